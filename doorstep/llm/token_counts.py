"""Count tokens per field or section by tokenizing each full document once.

Tokenizing the parts separately would give wrong counts, because tokens can span their boundaries.
"""

import re
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, concat_ws, length, lit, struct

from doorstep.llm.arrays import to_list_array, to_struct_array, lengths_to_offsets
from doorstep.llm.corpus import annotate
from doorstep.llm.tokens import Encoder
from doorstep.operators.columns import literal_name

SENTENCE_END_PATTERN = r"[.!?]+\s+|\n\s*"

# Fraction of a boundary-crossing token attributed to the earlier side, given its character counts on each side.
BOUNDARY_RULES = {
    "first": lambda before, after: 1.0,
    "last": lambda before, after: 0.0,
    "majority": lambda before, after: before >= after,
    "proportional": lambda before, after: before / (before + after),
}

_SPAN_SCHEMA = "name: string, start: long, end: long"


def attribute_tokens(
    docs: DataFrame, rule: str = "majority", tokenizer_path: str | None = None
) -> DataFrame:
    """Add ``n_tokens`` to each document, and ``tokens`` and ``n_crossing`` counts to each of its ``sections``.

    ``sections`` is an array of (name, start, end) in code points of ``text``, as produced by ``split_sections`` and
    ``concat_fields``. A token that crosses a boundary is attributed to the side with its ``first`` character, its
    ``last`` character or the ``majority`` of its characters (the earlier side on a tie), or is split ``proportional``
    to them. Counts therefore sum to ``n_tokens`` when sections partition the text. Sections may also overlap, nest
    or leave gaps.

    A null or empty text has no tokens. Null ``sections`` are treated as empty, a null start or end defaults to that
    of the text, and a section that ends before it starts is empty. All rows and columns are preserved, including
    duplicates, and no shuffle is needed. Texts are never truncated, and empty input returns no rows.
    """
    if rule not in BOUNDARY_RULES:
        raise ValueError(f"rule must be one of {', '.join(BOUNDARY_RULES)}")
    count_tokens = partial(
        _attribute_tokens_batch, Encoder(docs.sparkSession, tokenizer_path), rule
    )
    schema = f"n_tokens long, sections array<struct<{_SPAN_SCHEMA}, tokens: double, n_crossing: int>>"
    return annotate(
        docs,
        count_tokens,
        schema,
        col("sections").cast(f"array<struct<{_SPAN_SCHEMA}>>"),
    )


def split_sections(
    docs: DataFrame, end_pattern: str = SENTENCE_END_PATTERN, name: str = "sentence"
) -> DataFrame:
    """Add contiguous ``sections`` that cover the text, splitting after each match of the Python regex."""
    return annotate(
        docs,
        partial(_split_sections_batch, re.compile(end_pattern), name),
        f"sections array<struct<{_SPAN_SCHEMA}>>",
    )


def concat_fields(
    df: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Concatenate the fields into ``text`` and add one ``sections`` entry per field. Nulls become empty strings."""
    values = [coalesce(literal_name(field).cast("string"), lit("")) for field in fields]
    spans, start = [], lit(0).cast("long")
    for field, value in zip(fields, values):
        end = start + length(value)
        spans.append(
            struct(lit(field).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    return df.withColumns(
        {"text": concat_ws(separator, *values), "sections": array(*spans)}
    )


def _split_sections_batch(
    pattern: re.Pattern, name: str, texts: pa.Array
) -> pa.StructArray:
    starts, ends, counts = [], [], []
    for text in pc.fill_null(texts, "").to_pylist():
        boundaries = sorted({0, len(text), *map(re.Match.end, pattern.finditer(text))})
        starts += boundaries[:-1]
        ends += boundaries[1:]
        counts.append(len(boundaries) - 1)
    spans = to_struct_array(
        name=pa.repeat(name, len(ends)),
        start=np.array(starts, np.int64),
        end=np.array(ends, np.int64),
    )
    return to_struct_array(sections=to_list_array(lengths_to_offsets(counts), spans))


def _attribute_tokens_batch(
    encoder: Encoder, rule: str, texts: pa.Array, sections: pa.ListArray
) -> pa.StructArray:
    names, starts, ends = sections.flatten().flatten()
    offsets = lengths_to_offsets(
        pc.fill_null(pc.list_value_length(sections), 0).to_numpy()
    )
    boundaries = np.array(
        [pc.fill_null(starts, 0), pc.fill_null(ends, np.iinfo(np.int32).max)], np.int64
    )
    boundaries[1] = boundaries.max(axis=0)

    totals = np.zeros(len(texts), np.int64)
    tokens = np.zeros(len(names))
    n_crossing = np.zeros(len(names), np.int32)
    for row, text in enumerate(pc.fill_null(texts, "").to_pylist()):
        spans = encoder.spans(text)
        doc_slice = slice(*offsets[row : row + 2])
        totals[row] = len(spans[0])
        tokens[doc_slice], n_crossing[doc_slice] = _interval_join(
            *spans, boundaries[:, doc_slice], rule
        )
    section_counts = to_struct_array(
        name=names, start=starts, end=ends, tokens=tokens, n_crossing=n_crossing
    )
    return to_struct_array(
        n_tokens=totals, sections=to_list_array(offsets, section_counts)
    )


def _interval_join(
    starts: np.ndarray, ends: np.ndarray, boundaries: np.ndarray, rule: str
) -> tuple[np.ndarray, ...]:
    """Count the tokens between each pair of ``boundaries``, and those that cross either boundary.

    Token spans are sorted, so a binary search finds how many end before a boundary. Only the next one can cross it.
    """
    n_complete = np.searchsorted(ends, boundaries, "right")
    crosses = np.append(starts, np.iinfo(np.int64).max)[n_complete] < boundaries
    token_idx = n_complete[crosses]
    boundary = boundaries[crosses]
    n_before = n_complete.astype(float)
    n_before[crosses] += BOUNDARY_RULES[rule](
        boundary - starts[token_idx], ends[token_idx] - boundary
    )
    same_token = crosses.all(axis=0) & (n_complete[0] == n_complete[1])
    return n_before[1] - n_before[0], (crosses.sum(axis=0) - same_token) * (
        boundaries[1] > boundaries[0]
    )
