"""Tokenize full documents using a tokenizer file from the ``tokenizers`` library."""

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# The byte-level BPE pre-tokenization regex, and the bytes that its vocabulary files store without remapping.
_SPLIT_PATTERN = r"""(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class Encoder:
    """Produces the same token ids and offsets as ``tokenizers`` with ``add_special_tokens=False``.

    The tokenizer file, by default ``DEFAULT_TOKENIZER_FILE`` in ``$TOKENIZER_DIR``, is read on the driver and
    broadcast, so executors need no local copy; its size does not depend on the corpus. Plain byte-level BPE runs on
    ``tiktoken``, which is ten times faster.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER_FILE
        )
        definition = path.read_text(encoding="utf-8")
        self._definition = spark.sparkContext.broadcast(definition)
        self._ranks = spark.sparkContext.broadcast(
            _extract_bpe_ranks(json.loads(definition))
        )

    def ids(self, text: str) -> np.ndarray:
        ids = self._ranked_ids(text)
        return (
            np.array(
                self._general.encode(text, add_special_tokens=False).ids, np.uint32
            )
            if ids is None
            else ids
        )

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return token start and end offsets in code points. A token with a partial character spans all of it."""
        ids = self._ranked_ids(text)
        if ids is None:
            offsets = self._general.encode(text, add_special_tokens=False).offsets
            return tuple(np.array(offsets, np.int64).reshape(-1, 2).T)
        char_counts, starts_mid_char = self._token_shapes[:, ids]
        ends = np.cumsum(char_counts)
        return ends - char_counts - starts_mid_char, ends

    def _ranked_ids(self, text: str) -> np.ndarray | None:
        if self._ranks.value is None:
            return None
        try:
            return self._ranked.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # tiktoken's regex engine fails on a run of about a million whitespace characters.
            return None

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ranked(self) -> tiktoken.Encoding:
        ranks, special = self._ranks.value
        return tiktoken.Encoding(
            "corpus",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special,
        )

    @cached_property
    def _token_shapes(self) -> np.ndarray:
        """Lookup table by token id: how many characters start in the token, and whether it starts mid-character."""
        ranks, special = self._ranks.value
        tokens = ranks | {text.encode(): rank for text, rank in special.items()}
        table = np.zeros((2, max(tokens.values()) + 1), np.int64)
        continuation_bytes = bytes(range(0x80, 0xC0))
        table[:, list(tokens.values())] = [
            [len(token.translate(None, continuation_bytes)) for token in tokens],
            [token[0] in continuation_bytes for token in tokens],
        ]
        return table


def _extract_bpe_ranks(
    definition: dict,
) -> tuple[dict[bytes, int], dict[str, int]] | None:
    """Return mergeable ranks and special tokens for plain byte-level BPE with ids in merge order, otherwise None."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added = definition["added_tokens"]
    unsupported_options = [
        definition["normalizer"],
        definition["post_processor"],
        pre_tokenizer.get("add_prefix_space"),
        *(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ),
        *(
            token[option]
            for token in added
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    tokenizer_type = (
        model.get("type"),
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex"),
    )
    if any(unsupported_options) or tokenizer_type != ("BPE", "ByteLevel", True):
        return None
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merge_ids != sorted(set(merge_ids)):
        return None

    non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    byte_decoder = {256 + index: value for index, value in enumerate(non_printable)}
    special = {token["content"]: token["id"] for token in added}
    mergeable = (item for item in model["vocab"].items() if item[0] not in special)
    return {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in mergeable
    }, special
