"""Queries that run the corpus operators on a data directory with ``documents``, ``labels`` and ``benchmark`` tables.

Each query processes the full corpus. Texts and token ids returned by an operator are reported as checksums.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    posexplode_outer,
    sha2,
    size,
    when,
)

from doorstep.llm import (
    contamination,
    cross_entropy,
    lines,
    ordinal,
    packing,
    rules,
    sharding,
    substrings,
)
from doorstep.llm.near_duplicates import find_near_duplicates
from doorstep.llm.token_counts import attribute_tokens, split_sections
from doorstep.sources.tables import read_table

DOCUMENTS = "documents"
LABELS = "labels"
BENCHMARK = "benchmark"
JUNK, TOXIC, CLEAN = range(3)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per sentence, alongside the document total. A document with no text yields one row."""
    counts = attribute_tokens(split_sections(read_table(spark, data_dir, DOCUMENTS)))
    sentences = counts.select(
        "doc_id", "n_tokens", posexplode_outer("sections").alias("sentence", "span")
    )
    return sentences.select("doc_id", "n_tokens", "sentence", "span.*").drop("name")


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity on four-word shingles."""
    return find_near_duplicates(read_table(spark, data_dir, DOCUMENTS), shingle_words=4)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of nearly equal byte size. Shards cannot be added incrementally."""
    checksum = crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32")
    docs = read_table(spark, data_dir, DOCUMENTS).select(
        "doc_id", sharding.stored_size().alias("size"), checksum
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    assigned = sharding.assign_shards(docs, 8, col("size"))
    return assigned.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack pieces into as few 2,048-token sequences as possible, with no limit on documents per sequence."""
    pieces = packing.split_into_pieces(read_table(spark, data_dir, DOCUMENTS))
    checksummed = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_pieces(checksummed, packing.SequenceCapacity(documents=2048))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of at least 35 words and report how much was removed from each document."""
    deduplicated = substrings.remove_repeated_passages(
        read_table(spark, data_dir, DOCUMENTS), window_words=35
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected grade (junk < toxic < clean) and mark likely clean documents as kept."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    model = ordinal.fit_ordinal(
        docs, graded_ratings(read_table(spark, data_dir, LABELS)), grades=CLEAN + 1
    )
    graded = ordinal.grade_documents(docs, model, min_grade=CLEAN)
    return graded.select(
        "doc_id", "score", "expected_grade", "tail_probability", "kept"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line in the corpus, exactly or within an edit distance of two."""
    return lines.deduplicate_lines(read_table(spark, data_dir, DOCUMENTS)).drop(
        "removed"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and the results of the base check and the rules learned from the labels."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    evaluated = rules.apply_rules(
        docs, rules.learn_rules(docs, read_table(spark, data_dir, LABELS))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap the benchmark, and which items they match."""
    docs, items = (read_table(spark, data_dir, name) for name in (DOCUMENTS, BENCHMARK))
    n_items = size("item_ids").cast("long").alias("n_items")
    checksum = sha2(array_join("item_ids", ","), 256).alias("items_sha256")
    scanned = contamination.find_contamination(docs, items)
    return scanned.select(
        "doc_id", "n_words", "n_hit", n_items, checksum, "contaminated"
    )


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by cross-entropy difference between the documents labelled clean and the full corpus."""
    clean = graded_ratings(read_table(spark, data_dir, LABELS)).filter(
        col("grade") == CLEAN
    )
    return cross_entropy.cross_entropy_difference(
        read_table(spark, data_dir, DOCUMENTS), clean
    )


def graded_ratings(labels: DataFrame) -> DataFrame:
    """Combine the ``quality`` and ``toxic`` flags into one ``grade``, or null if they do not determine it."""
    is_prose = col("quality") == 1
    grade = when(col("quality") == 0, JUNK).when(is_prose & (col("toxic") == 1), TOXIC)
    return labels.select(
        "doc_id", grade.when(is_prose & (col("toxic") == 0), CLEAN).alias("grade")
    )
