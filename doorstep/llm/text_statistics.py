"""Per-document text statistics and the derived ratios used by quality rules."""

import string

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit

from doorstep.llm.arrays import to_struct_array, segmented_sum
from doorstep.llm.corpus import annotate
from doorstep.llm.words import WHITESPACE, WordSpans, build_byte_class, has_words

REPEAT_NGRAM_SIZE = 3

_COUNTED_BYTE_CLASSES = {
    "n_symbols": build_byte_class(b"#*$%&|<>"),
    "n_punctuation": build_byte_class(string.punctuation.encode()),
    "n_capitals": build_byte_class(string.ascii_uppercase.encode()),
    "n_digits": build_byte_class(string.digits.encode()),
}
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    *_COUNTED_BYTE_CLASSES,
)


def add_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``COUNT_COLUMNS`` for each text, splitting words on ASCII whitespace.

    ``word_chars`` counts code points in words. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that
    duplicate an earlier line. ``n_repeat_words`` counts words in a trigram that occurs more than once in the text.
    Capitals, digits and punctuation are ASCII only. All counts are 0 for a null or empty text. All rows and columns
    are preserved.
    """
    return annotate(
        docs, _compute_text_counts, ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    )


def quality_features() -> dict[str, Column]:
    """Return non-null features derived from ``COUNT_COLUMNS``. All except ``words`` are length-normalized."""

    def ratio(numerator: str, denominator: str) -> Column:
        return col(numerator) / greatest(denominator, lit(1))

    return {
        "words": col("n_words").cast("double"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "punctuation_share": ratio("n_punctuation", "word_chars"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "repeated_line_share": ratio("n_dup_lines", "n_lines"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
    }


def _compute_text_counts(texts: pa.Array) -> pa.StructArray:
    words = WordSpans(texts)
    lines = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    non_blank = has_words(lines.flatten())
    doc_idx = pc.list_parent_indices(lines).to_numpy()[non_blank].astype(np.int64)
    line_ids = lines.flatten().filter(non_blank).dictionary_encode().indices.to_numpy()
    return to_struct_array(
        n_words=words.counts,
        word_chars=np.diff(words.characters_before(words.bounds))
        - words.count(WHITESPACE),
        n_lines=np.bincount(doc_idx, minlength=len(texts)),
        n_dup_lines=np.bincount(
            doc_idx[pd.Series(doc_idx << 32 | line_ids).duplicated()],
            minlength=len(texts),
        ),
        n_repeat_words=_count_repeated_words(words),
        **{name: words.count(table) for name, table in _COUNTED_BYTE_CLASSES.items()},
    )


def _count_repeated_words(words: WordSpans) -> np.ndarray:
    starts = words.window_starts(REPEAT_NGRAM_SIZE)
    ngram_keys = pd.Series(
        words.owners[starts] << 32 | words.window_ids(starts, REPEAT_NGRAM_SIZE)
    )
    is_repeated = np.zeros(len(words.starts), dtype=bool)
    is_repeated[
        starts[ngram_keys.duplicated(keep=False), None] + np.arange(REPEAT_NGRAM_SIZE)
    ] = True
    return segmented_sum(is_repeated, words.offsets)
