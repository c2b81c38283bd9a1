"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing ``labels`` and
``benchmark``, and processes the full output of the previous stage. All stages but the last preserve their input
columns, including extra columns of any name. Text is never truncated, and empty input produces empty output.

Quality filtering and decontamination evaluate each row independently. The other stages key documents by id, so they
drop rows with a null id and deduplicate the rest, as described in ``doorstep.llm.corpus.deduplicate_by_id``.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, struct

from doorstep.llm.contamination import find_contamination
from doorstep.llm.corpus import deduplicate_by_id, join_ids, store
from doorstep.llm.lines import find_repeated_lines, remove_lines
from doorstep.llm.near_duplicates import find_near_duplicates
from doorstep.llm.packing import split_into_pieces, pack_pieces
from doorstep.llm.queries import BENCHMARK, DOCUMENTS, LABELS
from doorstep.llm.rules import apply_rules, learn_rules
from doorstep.operators.joins import lookup_join
from doorstep.scratch import new_scratch_path, scratch_scope
from doorstep.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base check (including null or empty text) or a rule learned from the labels."""
    evaluated = apply_rules(
        _pack_metadata(docs), learn_rules(docs, read_table(spark, sf_dir, LABELS))
    )
    return _unpack_metadata(evaluated.filter("kept"), docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate and near-duplicate lines, keeping the first occurrence.

    Lines are deduplicated across all documents. The next stage cannot detect a near-duplicate document once its lines
    are removed, so if a near-duplicate cluster loses any lines, its duplicates are dropped here. A duplicate keeps a
    line only if no other document contains it. Documents left without words are also dropped, text that was already
    null or empty passes through unchanged, and ``n_chars`` is recomputed if present.
    """
    docs = deduplicate_by_id(docs)
    duplicates = _find_near_duplicates(spark, docs)
    repeated_lines = find_repeated_lines(docs, yielding=duplicates)
    affected_docs = repeated_lines.select("doc_id").join(duplicates, "doc_id", "left")
    affected_clusters = affected_docs.select(
        coalesce("component_id", "doc_id").alias("component_id")
    ).distinct()
    ids_to_drop = store(
        lookup_join(
            duplicates, affected_clusters, ["component_id"], "left_semi"
        ).select("doc_id")
    )
    cleaned = remove_lines(
        join_ids(_pack_metadata(docs), ids_to_drop, "left_anti"), repeated_lines
    )
    result = _unpack_metadata(
        cleaned.filter((col("n_removed") == 0) | col("text").rlike(r"\S")), docs
    )
    if "n_chars" not in docs.columns:
        return result
    return result.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Documents without words are all kept."""
    docs = deduplicate_by_id(docs)
    duplicate_ids = _find_near_duplicates(spark, docs).select("doc_id")
    return _unpack_metadata(
        join_ids(_pack_metadata(docs), duplicate_ids, "left_anti"), docs
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark data. Null or empty text is never contaminated."""
    scanned = find_contamination(
        _pack_metadata(docs), read_table(spark, sf_dir, BENCHMARK)
    )
    return _unpack_metadata(scanned.filter(~col("contaminated")), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and packed position. Null or empty text yields one end token."""
    return pack_pieces(split_into_pieces(docs))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is written to shared scratch storage as Parquet and read back. Its intermediate files are deleted.
    """
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for name, stage in STAGES:
        output_path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs


def _find_near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Map each near-duplicate ``doc_id`` to its canonical document's id (``component_id``), deleting intermediate files."""
    path = new_scratch_path(spark, "near_copies")
    with scratch_scope(spark):
        store(
            find_near_duplicates(docs)
            .filter(~col("kept"))
            .select("doc_id", "component_id")
        ).write.parquet(path)
    return spark.read.parquet(path)


def _pack_metadata(docs: DataFrame) -> DataFrame:
    """Pack all columns except ``text`` into a struct so that operator output columns cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").dropFields("text").alias("row"))


def _unpack_metadata(packed: DataFrame, docs: DataFrame) -> DataFrame:
    return packed.select(
        *(
            col(name) if name == "text" else col("row")[name].alias(name)
            for name in docs.columns
        )
    )
