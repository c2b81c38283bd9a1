"""Vectorized byte and word operations on a block of texts, avoiding a Python object per word."""

from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from doorstep.llm.arrays import to_list_array, parent_indices, concat_ranges


def build_byte_class(members: bytes) -> bytes:
    """Build a lookup table for ``TextBuffer.within`` that flags the given byte values."""
    return bytes(value in members for value in range(256))


WHITESPACE = build_byte_class(b" \t\n\v\f\r")
ASCII_NON_ALPHANUMERIC = build_byte_class(
    bytes(value for value in range(128) if not chr(value).isalnum())
)
_UTF8_CONTINUATION = build_byte_class(bytes(range(0x80, 0xC0)))


def compute_digests(values: pa.Array) -> np.ndarray:
    """Return the 128-bit hash of each binary value as two uint64 columns."""
    return np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, values.to_numpy(False))), np.uint64
    ).reshape(-1, 2)


def has_words(lines: pa.Array) -> np.ndarray:
    """Return a mask of the lines that contain anything other than ASCII whitespace."""
    return ~pc.or_(pc.ascii_is_space(lines), pc.equal(lines, "")).to_numpy(
        zero_copy_only=False
    )


class TextBuffer:
    """A contiguous buffer of UTF-8 texts. Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``; nulls are treated as empty.

    If ``lower`` is set, only ASCII letters are lowercased, so offsets are unchanged.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        binary = pc.fill_null(texts.cast(pa.large_binary()), b"")
        _, offsets, data = binary.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
        self.raw = data[bounds[0] : bounds[-1]].to_pybytes() if data else b""
        if lower:
            self.raw = self.raw.lower()
        self.data = np.frombuffer(self.raw, np.uint8)
        self.bounds = bounds - bounds[0]

    def within(self, table: bytes) -> np.ndarray:
        """Return a mask of the bytes that match a ``build_byte_class`` table."""
        return np.frombuffer(self.raw.translate(table), dtype=bool)

    def count(self, table: bytes) -> np.ndarray:
        """Count the bytes in each text that match a ``build_byte_class`` table."""
        return np.diff(np.searchsorted(np.flatnonzero(self.within(table)), self.bounds))

    def characters_before(self, positions: np.ndarray) -> np.ndarray:
        """Count the code points in the block that start before each byte position."""
        return positions - np.searchsorted(self._continuations, positions)

    @cached_property
    def _continuations(self) -> np.ndarray:
        return np.flatnonzero(self.within(_UTF8_CONTINUATION))


class WordSpans(TextBuffer):
    """Byte spans of the words delimited by ``separators``, indexed across the whole block.

    Word ``w`` is ``data[starts[w]:ends[w]]``, and text ``i`` has ``counts[i]`` words starting at ``offsets[i]``.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = False
    ):
        super().__init__(texts, lower)
        self._inside = ~self.within(separators)
        after_separator, before_separator = np.ones((2, len(self.data) + 1), dtype=bool)
        after_separator[1:] = before_separator[:-1] = ~self._inside
        after_separator[self.bounds] = before_separator[self.bounds] = True
        self.starts = np.flatnonzero(self._inside & after_separator[:-1])
        self.ends = np.flatnonzero(self._inside & before_separator[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return parent_indices(self.counts)

    @cached_property
    def values(self) -> pa.Array:
        """The words as binary values."""
        offsets = np.concatenate([[0], np.cumsum(self.ends - self.starts)]).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data[self._inside])]
        return pa.Array.from_buffers(pa.binary(), len(self.starts), buffers)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.values.dictionary_encode()

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct words of the block."""
        return self._encoded.dictionary

    @cached_property
    def ids(self) -> np.ndarray:
        """Each word's index in the ``vocabulary``."""
        return self._encoded.indices.to_numpy().astype(np.int64)

    @cached_property
    def vocabulary_digests(self) -> np.ndarray:
        return compute_digests(self.vocabulary)

    def hashes(self, half: int = 0) -> np.ndarray:
        """Return one 64-bit half of each word's digest. Unlike ids, hashes are stable across blocks."""
        return self.vocabulary_digests[:, half][self.ids]

    def stems(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's text index and first ``length`` bytes (max 8) as an integer, skipping shorter words."""
        has_min_length = self.ends - self.starts >= length
        byte_windows = np.ndarray(len(self.raw), "<u8", self.raw + bytes(8), strides=1)
        return self.owners[has_min_length], byte_windows[
            self.starts[has_min_length]
        ] & np.uint64(256**length - 1)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that fits within one text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def window_ids(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Factorize windows into dense, collision-free ids. Windows are truncated at the end of their text."""
        remaining_words = self.offsets[1:][self.owners[starts]] - starts
        base = len(self.vocabulary) + 1
        ids = np.zeros(len(starts), dtype=np.int64)
        limit = 1
        for step in range(width):
            if limit * base >= 2**63:
                ids, limit = pd.factorize(ids)[0], len(starts)
            ids = ids * base + np.where(
                step < remaining_words, self.ids.take(starts + step, mode="clip") + 1, 0
            )
            limit *= base
        return pd.factorize(ids)[0]

    def joined(self, mask: np.ndarray | None = None) -> pa.Array:
        """Join each text's words with single spaces, keeping only those selected by ``mask`` if given."""
        if mask is None:
            return pc.binary_join(to_list_array(self.offsets, self.values), b" ")
        offsets = np.searchsorted(np.flatnonzero(mask), self.offsets)
        return pc.binary_join(to_list_array(offsets, self.values.filter(mask)), b" ")

    def character_spans(
        self, start_word: np.ndarray, end_word: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert word ranges ``[start_word, end_word)`` to code-point offsets within their text."""
        text_offset = self.characters_before(
            self.bounds[np.searchsorted(self.offsets, start_word, "right") - 1]
        )
        start = self.characters_before(self.starts[start_word])
        end = self.characters_before(self.ends[end_word - 1])
        return start - text_offset, end - text_offset
