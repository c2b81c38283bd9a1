"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string"
VOCABULARY = [
    prefix + stem + suffix
    for prefix in ("ba", "Ke", "lo", "mü", "ñe", "si", "to", "Vu")
    for stem in ("ra", "de", "fi", "go", "hu", "語", "pe", "É")
    for suffix in ("", "n", "s,", "t.", "x", "7", "😀", "'s")
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n",
    "one",
    "ONE",
    " one\n",
    "one two",
    "a b c d\x1ce\x00f",
    "é" * 40,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(rng: random.Random, num_words: int) -> str:
    return "".join(
        rng.choice(VOCABULARY) + rng.choice([" "] * 12 + ["\n", "  ", "\t"])
        for _ in range(num_words)
    ).strip()


def mutate_text(rng: random.Random, text: str, num_changes: int) -> str:
    words = split_words(text)
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = rng.choice(VOCABULARY)
    return " ".join(words)


def assign_doc_ids(texts: list[str | None]) -> dict[int, str | None]:
    """Assign shuffled document IDs, including negative values and values that exceed 32 bits."""
    ids = [(index - 5) * 3_000_000_007 for index in range(len(texts))]
    random.Random(0).shuffle(ids)
    return dict(zip(ids, texts))


def make_docs_df(
    spark: SparkSession, texts: dict[int, str | None], num_partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(
        spark.sparkContext.parallelize(list(texts.items()), num_partitions), SCHEMA
    ).cache()


def collect_by_id(df: DataFrame, *columns: str) -> dict[int, tuple]:
    rows = df.select("doc_id", *columns).collect()
    rows_by_id = {row[0]: tuple(row[1:]) for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def brute_force_components(nodes: list, has_edge) -> dict:
    """Map each node to the smallest node in its connected component, using pairwise comparison."""
    components = []
    for node in nodes:
        adjacent = [
            component
            for component in components
            if any(has_edge(node, other) for other in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [{node}.union(*adjacent)]
    return {node: min(component) for component in components for node in component}
