"""Test that multi-stage operators return the same rows when Spark recomputes stages."""

import random

import pytest

from doorstep.llm.cross_entropy import cross_entropy_difference
from doorstep.llm.lines import deduplicate_lines
from doorstep.llm.sharding import assign_shards
from doorstep.llm.substrings import remove_repeated_passages
from tests.compare import assert_same_rows
from tests.faults import losing_shuffle_output
from tests.llm.corpora import make_docs_df, assign_doc_ids, generate_text

OPERATORS = {
    "lines": deduplicate_lines,
    "passages": lambda docs: remove_repeated_passages(docs, 12, 5).drop("removed"),
    "shards": lambda docs: assign_shards(docs, 5),
    "entropy": lambda docs: cross_entropy_difference(
        docs, docs.filter("doc_id % 2 = 0"), max_frequent=2000
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, small_blocks, spread_out, name
):
    rng = random.Random(12)
    passages = [generate_text(rng, 30) for _ in range(40)]
    docs = make_docs_df(
        spark,
        assign_doc_ids(
            [f"{generate_text(rng, 20)}\n{rng.choice(passages)}{n}" for n in range(150)]
        ),
    )
    with losing_shuffle_output(spark):
        recovered = OPERATORS[name](docs).toArrow()
    assert_same_rows(recovered, OPERATORS[name](docs).toArrow())
