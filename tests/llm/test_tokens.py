"""Tests for token attribution and sequence packing, using the tokenizers library as the reference."""

import math
import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from doorstep.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    best_fit,
    split_into_pieces,
    pack_pieces,
)
from doorstep.llm.queries import best_fit_packing
from doorstep.llm.token_counts import (
    BOUNDARY_RULES,
    attribute_tokens,
    concat_fields,
    split_sections,
)
from doorstep.llm.tokens import DEFAULT_TOKENIZER_FILE, Encoder
from doorstep.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    assign_doc_ids,
    generate_text,
)


def tokenizer_file(name=DEFAULT_TOKENIZER_FILE):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False)


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER_FILE, "word_bpe_49k.json"])
def test_ids_and_offsets_match_tokenizers_library(spark, name):
    encoder = Encoder(spark, tokenizer_file(name))
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    rng = random.Random(4)
    fragments = [*" \n\t\r\x1c\x85  aZé語😀́0٣.'", "'s", "'LL", "<|endoftext|>", "the"]
    for text in [
        *EDGE_CASE_TEXTS[1:],
        "a" * 5000,
        *("".join(rng.choices(fragments, k=40)) for _ in range(300)),
    ]:
        expected = tokenizer.encode(text, add_special_tokens=False)
        assert encoder.ids(text).tolist() == expected.ids
        assert list(zip(*encoder.spans(text))) == expected.offsets


def test_encodes_very_long_whitespace_run(spark, encode):
    text = " " * 1_100_000 + "x"
    assert Encoder(spark).ids(text).tolist() == encode(text).ids


@pytest.mark.parametrize("rule", BOUNDARY_RULES)
def test_section_token_counts_follow_boundary_rule(spark, small_blocks, encode, rule):
    def compute_token_share(token_span, start, end):
        token_start, token_end = token_span
        if rule == "proportional":
            return max(0, min(token_end, end) - max(token_start, start)) / (
                token_end - token_start
            )
        return (
            start
            <= {
                "first": token_start,
                "last": token_end - 1,
                "majority": (token_start + token_end - 1) // 2,
            }[rule]
            < end
        )

    rng = random.Random(5)
    texts = assign_doc_ids(
        [*EDGE_CASE_TEXTS, *(generate_text(rng, 60) for _ in range(30))]
    )
    result = attribute_tokens(
        split_sections(make_docs_df(spark, texts), r"[ra]|\. "), rule
    )
    for doc_id, (n_tokens, sections) in collect_by_id(
        result, "n_tokens", "sections"
    ).items():
        token_spans = encode(texts[doc_id]).offsets
        assert (
            n_tokens
            == len(token_spans)
            == pytest.approx(sum(section.tokens for section in sections))
        )
        for _, start, end, count, n_crossing in sections:
            assert count == pytest.approx(
                sum(
                    compute_token_share(token_span, start, end)
                    for token_span in token_spans
                )
            )
            assert n_crossing == sum(
                token_start < start < token_end or token_start < end < token_end
                for token_start, token_end in token_spans
            )


def test_token_spanning_two_fields_is_counted_once(spark):
    docs = spark.createDataFrame(
        [(1, "he", "llo world"), (2, None, "world")],
        "doc_id long, title string, body string",
    )
    token_counts = collect_by_id(
        attribute_tokens(concat_fields(docs, ["title", "body"], "")),
        "n_tokens",
        "sections.tokens",
    )
    assert token_counts == {1: (2, [0, 2]), 2: (1, [0, 1])}


def test_token_attribution_does_not_truncate_long_text(spark, encode):
    text = generate_text(random.Random(13), 60_000)
    row = attribute_tokens(split_sections(make_docs_df(spark, {1: text}, 1))).first()
    assert (
        row.n_tokens
        == sum(section.tokens for section in row.sections)
        == len(encode(text))
    )
    assert row.sections[-1].end == len(text)


def test_handles_null_reversed_and_out_of_range_sections(spark):
    sections = [("all", None, None), ("reversed", 5, 2), ("beyond", 5, 99), None]
    schema = "doc_id long, text string, sections array<struct<name: string, start: int, end: int>>"
    docs = spark.createDataFrame(
        [(1, "hello world", sections), (2, "hello", None), (3, None, sections)], schema
    )
    token_counts = collect_by_id(attribute_tokens(docs), "n_tokens", "sections.tokens")
    assert token_counts == {1: (2, [2, 0, 1, 2]), 2: (1, []), 3: (0, [0, 0, 0, 0])}


@pytest.mark.parametrize("score", ["norm", "dot"])
def test_packing_respects_capacity_limits_and_round_trips_documents(
    spark, small_blocks, encode, score
):
    rng = random.Random(6)
    capacity = SequenceCapacity(tokens=128, documents=4, attention=6000)
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS * 3,
            generate_text(rng, 3000),
            *(generate_text(rng, rng.randrange(20)) for _ in range(200)),
        ]
    )
    packed = pack_pieces(
        split_into_pieces(make_docs_df(spark, texts), max_tokens=64),
        capacity,
        score,
        pool_pieces=150,
    )

    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    loads = [
        (sum(row.lengths), len(row.lengths), sum(n * n for n in row.lengths))
        for row in sequences.values()
    ]
    assert (np.max(loads, axis=0) <= capacity).all() and (
        np.max(loads, axis=0) >= 0.95 * np.array(capacity)
    ).all()

    restored = defaultdict(list)
    for row in packed.orderBy("doc_id", "piece").collect():
        assert row.start == len(restored[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        ids = np.frombuffer(sequences[row.sequence_id].ids, "<u4")
        restored[row.doc_id] += ids[row.offset : row.offset + row.length].tolist()
    assert restored == {
        doc_id: [*encode(text).ids, 0] for doc_id, text in texts.items()
    }


def test_best_fit_weights_select_dimension_to_optimize():
    lengths = np.array([8, 4, 3, 1])
    capacity = SequenceCapacity(10, 3, 100)
    assert best_fit(lengths, capacity, "norm", (1, 0, 0))[0].tolist() == [0, 1, 1, 0]
    assert best_fit(lengths, capacity, "norm", (0, 1, 0))[0].tolist() == [0, 1, 1, 1]


def test_raises_when_piece_exceeds_sequence_capacity(spark):
    with pytest.raises(ValueError, match="exceeds"):
        pack_pieces(
            split_into_pieces(make_docs_df(spark, {1: "one two three"})),
            SequenceCapacity(attention=9),
        )


def test_packing_is_near_optimal_on_sample_corpus(spark, sample_dir, encode):
    texts = (
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    ids = {doc_id: np.array([*encode(text).ids, 0], "<u4") for doc_id, text in texts}
    sequence_lengths = defaultdict(int)
    for row in best_fit_packing(spark, sample_dir).orderBy("offset").collect():
        assert row.offset == sequence_lengths[row.sequence_id]
        assert row.ids_crc32 == zlib.crc32(
            ids[row.doc_id][row.start : row.start + row.length]
        )
        sequence_lengths[row.sequence_id] += row.length
    assert (
        sum(sequence_lengths.values()) == sum(map(len, ids.values()))
        and max(sequence_lengths.values()) == 2048
    )
    assert len(sequence_lengths) <= 1.005 * math.ceil(
        sum(sequence_lengths.values()) / 2048
    )
