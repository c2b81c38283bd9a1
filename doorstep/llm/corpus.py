"""Shared helpers for corpus operators: document id handling, block processing and materialization."""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    count,
    inline,
    lit,
    make_valid_utf8,
    max_by,
    octet_length,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from doorstep.llm.arrays import lengths_to_offsets
from doorstep.operators.columns import literal_name
from doorstep.scratch import materialize
from doorstep.session import configured

BLOCK_BYTES = 2 << 20
MAX_BROADCAST_IDS = 2_000_000

# Shuffle files are not needed after materialization, and would otherwise remain until garbage collection.
_RELEASE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


class Corpus(NamedTuple):
    """Documents with unique ids, along with their row count and total text size in bytes."""

    docs: DataFrame
    rows: int
    text_bytes: int


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage so that it survives executor loss, and clean up its shuffle files."""
    with configured(df.sparkSession, _RELEASE_SHUFFLES):
        return materialize(df)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``.

    Rows with a null id are dropped. For duplicate ids, the row whose text sorts last is kept. Ids are counted
    first, so texts are shuffled only if there are duplicates.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter(col("count") > 1).count() == 0:
        return docs
    row = struct(*map(literal_name, docs.columns))
    return store(
        docs.groupBy("doc_id")
        .agg(max_by(row, struct("text", to_json(row))).alias("r"))
        .select("r.*")
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), _valid_text())


def deduplicate_texts_by_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, then apply ``deduplicate_by_id``."""
    return deduplicate_by_id(select_id_and_text(docs))


def build_corpus(docs: DataFrame) -> Corpus:
    """Apply ``deduplicate_texts_by_id`` and compute the statistics used to size shuffles."""
    docs = deduplicate_texts_by_id(docs)
    row_count, text_bytes = docs.agg(count("*"), F.sum(octet_length("text"))).first()
    return Corpus(docs, row_count, text_bytes or 0)


def join_ids(
    docs: DataFrame, ids: DataFrame, how: str, max_broadcast: int = MAX_BROADCAST_IDS
) -> DataFrame:
    """Join documents to a narrow table on ``doc_id``.

    Counts ``ids`` and broadcasts up to ``max_broadcast`` rows to avoid shuffling texts. Larger tables are shuffled.
    """
    return docs.join(
        broadcast(ids) if ids.count() <= max_broadcast else ids, "doc_id", how
    )


def flag_ids(
    docs: DataFrame, ids: DataFrame, name: str, max_broadcast: int = MAX_BROADCAST_IDS
) -> DataFrame:
    """Add a boolean column ``name`` indicating whether the row's ``doc_id`` is in ``ids``."""
    flagged_ids = store(ids.select("doc_id").distinct()).withColumn(name, lit(True))
    return join_ids(docs.drop(name), flagged_ids, "left", max_broadcast).withColumn(
        name, col(name).isNotNull()
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents by id hash, returning ``doc_id``, ``text`` and ``label``.

    Null labels are ignored. If a document has multiple labels, the minimum is used.
    """
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.min(label).alias("label"))
        .filter(col("label").isNotNull())
    )
    sampled_labels = (
        doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return sampled_docs.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def annotate(
    docs: DataFrame,
    annotator: Callable[..., pa.StructArray],
    schema: str,
    *extra_columns: Column,
) -> DataFrame:
    """Call ``annotator(texts, *extra_columns)`` on each block and add its fields as columns, without a shuffle."""
    output_schema = StructType.fromDDL(schema)

    def annotate_blocks(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                annotator(*(column[rows] for column in columns))
                for rows in _block_slices(columns[0])
            ]
        )

    annotations = arrow_udf(annotate_blocks, output_schema)(
        _valid_text(), *extra_columns
    )
    # Wrap the UDF in a generator so that a downstream filter on its output cannot make Spark evaluate it twice.
    passthrough_columns = map(literal_name, docs.drop(*output_schema.names).columns)
    return docs.select(*passthrough_columns, inline(array(annotations)))


def map_blocks(
    docs: DataFrame, convert: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``convert`` to each block of documents and return the resulting rows."""
    return docs.mapInArrow(partial(_convert_blocks, convert), schema)


def _valid_text() -> Column:
    return make_valid_utf8(col("text").cast("string")).alias("text")


def _convert_blocks(
    convert: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in _block_slices(batch["text"]):
            yield convert(batch[rows])


def _block_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of at most ``BLOCK_BYTES`` of text to bound task memory. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.fill_null(pc.binary_length(texts), 0).to_numpy())
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + BLOCK_BYTES, "right")) - 1,
        )
        yield slice(start, end)
        start = end
