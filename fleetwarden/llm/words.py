"""Vectorized tokenization and word hashing for batches of texts."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = " \t\n\v\f\r"

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
# The golden ratio as a 64-bit fraction, and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def group_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum consecutive groups of rows, returning 0 for empty groups."""
    sums = np.zeros((len(counts), *values.shape[1:]), values.dtype)
    sums[counts > 0] = np.add.reduceat(
        values, counts_to_offsets(counts)[:-1][counts > 0]
    )
    return sums


def to_raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' bytes, and each text's offset into it."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_raw_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class TokenizedBatch:
    """The words of a batch as byte ranges in text order, with the word count of each text."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word over all of its bytes, in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        windows = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        hashes = mix64(
            windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        )
        long_idx = np.flatnonzero(self.lengths > 8)
        n_tail = (self.lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, n_tail)
        pos = 8 * concat_ranges(1, n_tail)
        tail = windows[self.starts[word_idx] + pos]
        tail &= _LOW_BYTE_MASKS[np.minimum(self.lengths[word_idx] - pos, 8)]
        hashes[long_idx] += group_sums(
            mix64(tail + pos.view(np.uint64) * GOLDEN_RATIO_64), n_tail
        )
        return hashes + self.lengths.view(np.uint64) * GOLDEN_RATIO_64

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the bytes of the words at the given indices."""
        lengths = self.lengths[indices]
        return from_raw_bytes(
            self.data[concat_ranges(self.starts[indices], lengths)],
            counts_to_offsets(lengths),
        )


def split_words(texts: pa.Array, separators: str = WHITE_SPACE) -> TokenizedBatch:
    """Split texts into maximal runs of non-separator characters. Separators must be ASCII."""
    data, offsets = to_raw_bytes(texts)
    lookup_table = bytes(chr(byte) not in separators for byte in range(256))
    in_word = np.frombuffer(
        b"\0" + data.tobytes().translate(lookup_table) + b"\0", bool
    )
    before, after = in_word[:-1], in_word[1:]
    is_boundary = before != after
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & after)
    ends = np.flatnonzero(is_boundary & before)
    return TokenizedBatch(
        data, starts, ends - starts, np.diff(np.searchsorted(starts, offsets))
    )


def tokenize_lowercase(texts: pa.Array, digits: bool = True) -> TokenizedBatch:
    """Lowercase texts and tokenize them into runs of Unicode letters and, optionally, digits."""
    word_chars = string.ascii_lowercase + string.digits * digits
    separators = "".join(
        chr(code) for code in range(128) if chr(code) not in word_chars
    )
    non_word = r"[^\x00-\x7F\pL\pM" + r"\pN" * digits + "]"
    return split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), non_word, " "), separators
    )


def ngram_hashes(
    hashes: np.ndarray, counts: np.ndarray, n: int, short_texts: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each word n-gram, and the n-gram count of each text.

    With `short_texts`, a text with 1 to `n - 1` words gets a single hash of all its words.
    """
    ngram_counts = np.maximum(counts - n + 1, np.minimum(counts, int(short_texts)))
    padded = np.insert(hashes, np.repeat(np.cumsum(counts), n - 1), 0)
    ngrams = padded[: len(padded) - n + 1]
    for offset in range(1, n):
        ngrams = mix64(ngrams * GOLDEN_RATIO_64 + padded[offset : offset + len(ngrams)])
    return (
        ngrams[concat_ranges(counts_to_offsets(counts + n - 1)[:-1], ngram_counts)],
        ngram_counts,
    )
