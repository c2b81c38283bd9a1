"""Fuzzy-join two lists of names on an edit distance of at most two, without comparing all pairs.

Each name is expanded into signatures (blocking keys), such that two names within that distance always share
one. Only names with a common signature are compared, so no match is missed, and a shared prefix such as
"Tiendas" creates no candidates by itself.
"""

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    expr,
    floor,
    left,
    levenshtein,
    lit,
    right,
    sequence,
    substr,
    xxhash64,
)

MAX_EDIT_DISTANCE = 2
# Up to this length, signatures are built by deleting single characters. Longer names have whole segments
# deleted instead, so that the number of signatures does not grow with name length.
SHORT_NAME_LENGTH = 64
NUM_SEGMENTS = 8


def find_fuzzy_matches(names: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return all (``name``, ``candidate``, ``distance``) matches between two one-column tables of distinct strings."""
    # Each name expands to hundreds of signatures, so repartition even small inputs across all cores.
    num_partitions = names.sparkSession.sparkContext.defaultParallelism
    names, candidates = (
        df.toDF("text").repartition(num_partitions, "text")
        for df in (names, candidates)
    )
    length = F.length("text")
    deltas = range(-MAX_EDIT_DISTANCE, MAX_EDIT_DISTANCE + 1)
    length_deltas = [
        pair
        for pair in product(deltas, deltas)
        if sum(map(abs, pair)) <= MAX_EDIT_DISTANCE
    ]

    probes = _generate_character_deletions(
        names.filter(length <= SHORT_NAME_LENGTH + MAX_EDIT_DISTANCE)
    ).union(
        _generate_segment_deletions(
            names.filter(length > SHORT_NAME_LENGTH - MAX_EDIT_DISTANCE), length_deltas
        )
    )
    index = _generate_character_deletions(
        candidates.filter(length <= SHORT_NAME_LENGTH)
    ).union(
        _generate_segment_deletions(
            candidates.filter(length > SHORT_NAME_LENGTH), [(0, 0)]
        )
    )
    # Force a sort-merge join: Spark's size estimates ignore the signature fan-out and could trigger a broadcast.
    pairs = probes.toDF("name", "signature").join(
        index.toDF("candidate", "signature").hint("merge"), "signature"
    )
    return (
        pairs.select(
            "name",
            "candidate",
            levenshtein("name", "candidate", MAX_EDIT_DISTANCE).alias("distance"),
        )
        .filter(col("distance") >= 0)
        .distinct()
    )


def _generate_character_deletions(names: DataFrame) -> DataFrame:
    """Generate signatures by deleting up to two characters from each name. Deleting past the end is a no-op."""

    def delete_char(text_col: str, position_col: str) -> Column:
        return concat(
            left(text_col, col(position_col) - 1),
            substr(text_col, col(position_col) + 1),
        )

    first_deletions = names.withColumn(
        "i", explode(sequence(lit(1), F.length("text") + 1))
    )
    first_deletions = first_deletions.withColumn("shorter", delete_char("text", "i"))
    second_deletions = first_deletions.withColumn(
        "j", explode(sequence("i", F.length("shorter") + 1))
    )
    return second_deletions.select("text", xxhash64(delete_char("shorter", "j")))


def _generate_segment_deletions(
    names: DataFrame, length_deltas: list[tuple[int, int]]
) -> DataFrame:
    """Generate signatures by deleting two of ``NUM_SEGMENTS`` segments; two edits leave all others intact.

    Segment boundaries are based on the candidate's length. ``length_deltas`` lists the possible changes in
    the length of the two segments from candidate to name.
    """
    variants = names.withColumn(
        "pieces", explode(_pairs(combinations(range(NUM_SEGMENTS), 2)))
    )
    variants = variants.withColumn("growth", explode(_pairs(length_deltas)))
    first = col("pieces")[0]
    second = col("pieces")[1]
    candidate_length = F.length("text") - col("growth")[0] - col("growth")[1]

    def get_offset(segment: Column) -> Column:
        return floor(candidate_length * segment / NUM_SEGMENTS).cast("int")

    prefix = left("text", get_offset(first))
    middle = substr(
        "text",
        get_offset(first + 1) + col("growth")[0] + 1,
        get_offset(second) - get_offset(first + 1),
    )
    suffix = right("text", candidate_length - get_offset(second + 1))
    return variants.select(
        "text", xxhash64(candidate_length, first, second, prefix, middle, suffix)
    )


def _pairs(pairs) -> Column:
    return expr("array({})".format(", ".join(f"array({a}, {b})" for a, b in pairs)))
