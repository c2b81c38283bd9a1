import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from doorstep.llm.edit_distance import within_edits
from doorstep.llm.lines import deduplicate_lines
from doorstep.llm.linking import ComparisonLimits
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    assign_doc_ids,
    generate_text,
    brute_force_components,
    split_words,
)


def is_within_edit_distance(a, b, max_edits):
    """Check that the edit distance is at most ``max_edits`` by recursively trying each edit at the first mismatch."""
    if abs(len(a) - len(b)) > max_edits:
        return False
    mismatch = next((index for index, (x, y) in enumerate(zip(a, b)) if x != y), None)
    return mismatch is None or any(
        is_within_edit_distance(a[mismatch + i :], b[mismatch + j :], max_edits - 1)
        for i, j in ((0, 1), (1, 0), (1, 1))
    )


def apply_random_edits(rng, line, num_edits):
    for _ in range(num_edits):
        index = rng.randrange(len(line) + 1)
        line = (
            line[:index]
            + rng.choice(["", "q", "ß", "😀"])
            + line[index + rng.randrange(2) :]
        )
    return line


def brute_force(texts, max_edits, min_length, min_count):
    lines_by_doc = {
        doc_id: text.split("\n") if text else []
        for doc_id, text in sorted(texts.items())
    }
    non_blank_lines = [
        line for lines in lines_by_doc.values() for line in lines if split_words(line)
    ]
    cluster_by_line = brute_force_components(
        list(set(non_blank_lines)),
        lambda a, b: is_within_edit_distance(
            a, b, min(len(a), len(b), min_length) * max_edits // min_length
        ),
    )
    cluster_sizes = Counter(map(cluster_by_line.get, non_blank_lines))
    seen = set()
    result = {}
    for doc_id, lines in lines_by_doc.items():
        retained_lines = []
        for line in lines:
            if (
                line not in cluster_by_line
                or cluster_by_line[line] not in seen
                or cluster_sizes[cluster_by_line[line]] < min_count
            ):
                retained_lines.append(line)
            seen.add(cluster_by_line.get(line))
        result[doc_id] = (
            len(lines),
            len(lines) - len(retained_lines),
            None if texts[doc_id] is None else "\n".join(retained_lines),
        )
    return result


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.text("ab😀", max_size=10), min_size=2, max_size=8), st.integers(0, 5)
)
def test_bit_parallel_edit_distance_matches_brute_force(lines, max_edits):
    left, right = np.divmod(np.arange(len(lines) ** 2), len(lines))
    expected = [
        is_within_edit_distance(lines[a], lines[b], max_edits)
        for a, b in zip(left, right)
    ]
    assert within_edits(max_edits, pa.array(lines), left, right).tolist() == expected


@pytest.mark.parametrize(
    ("max_edits", "min_length", "min_count", "crowd"), [(2, 30, 2, 25), (3, 8, 4, 4096)]
)
def test_deduplicate_lines_matches_brute_force(
    spark, small_blocks, max_edits, min_length, min_count, crowd
):
    rng = random.Random(max_edits)
    base_lines = [
        " ".join(split_words(generate_text(rng, rng.randrange(1, 12))))
        for _ in range(40)
    ]
    line_pool = [
        apply_random_edits(rng, rng.choice(base_lines), rng.randrange(5))
        for _ in range(350)
    ] + ["", "  ", "\r"]
    line_pool += [
        f"This footer is the same on every page, but for {rng.randrange(10**5)}"
        for _ in range(120)
    ]
    long_line = " ".join(split_words(generate_text(rng, 1500)))
    docs = [
        "\n".join(rng.choices(line_pool, k=rng.randrange(1, 12))) for _ in range(120)
    ]
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *docs,
            long_line,
            f"x{long_line}y",
            f"wxyz{long_line}wxyz",
            f"{base_lines[0]}\n" * 300,
        ]
    )

    options = {"max_edits": max_edits, "min_length": min_length, "min_count": min_count}
    result = deduplicate_lines(
        make_docs_df(spark, texts), limits=ComparisonLimits(16, crowd), **options
    )
    assert collect_by_id(result, "n_lines", "n_removed", "text") == brute_force(
        texts, **options
    )


def test_allows_one_edit_at_15_code_points_and_two_at_30(spark):
    duplicate_pairs = [
        ("a" * 29, "a" * 30),
        ("é" * 15, "é" * 7 + "x" + "é" * 7),
        ("b" * 30, "b" * 32),
        ("c" * 5, "c" * 5),
    ]
    distinct_pairs = [
        ("d" * 29, "d" * 31),
        ("ñ" * 14, "ñ" * 15),
        ("e" * 20, "e" * 18 + "xy"),
    ]
    texts = dict(enumerate(map("\n".join, duplicate_pairs + distinct_pairs)))
    expected = [(1,)] * len(duplicate_pairs) + [(0,)] * len(distinct_pairs)
    assert collect_by_id(
        deduplicate_lines(make_docs_df(spark, texts)), "n_removed"
    ) == dict(enumerate(expected))


def test_rejects_max_edits_equal_to_min_length(spark):
    with pytest.raises(ValueError, match="max_edits"):
        deduplicate_lines(make_docs_df(spark, {}), max_edits=5, min_length=5)
