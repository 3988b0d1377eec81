"""Batch encoding of texts to token ids, using a tokenizer file from the `tokenizers` library."""

import codecs
import json
import re
import string
from array import array
from collections.abc import Callable, Iterable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fleetwarden.llm.batches import release_memory
from fleetwarden.llm.words import TokenizedBatch, from_raw_bytes, to_raw_bytes

# Per-task cache limits: approximate number of text segments, and maximum bytes per segment.
_CACHED_PARTS, _LONGEST_CACHED = 600_000, 40
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# Byte-level vocabularies map bytes with no visible Latin-1 character to code points from U+0100 up.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(0x100 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
)


def _pack_ids(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


def _map_bytes(convert: Callable[[bytes], bytes], values: pa.Array) -> pa.Array:
    return pa.array(
        list(map(convert, values.to_numpy(zero_copy_only=False))), pa.large_binary()
    )


def _build_byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_IS_LETTER = _build_byte_mask(string.ascii_letters.encode())
# Bytes that cannot start a whitespace character or a special token.
_STARTS_WORD = _build_byte_mask(range(0x21, 0x100)) & ~_build_byte_mask(
    _WHITESPACE_LEAD_BYTES + b"<"
)


class _TokenCache:
    """Lazily populated cache mapping text segments to packed token ids.

    Entries are stored in flat arrays, looked up by binary search on sorted hashes and verified by
    comparing the full segment. A dict would use three times the memory.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merge = self.tokenizer.model.tokenize
        self._forget()
        release_memory()

    def _forget(self) -> None:
        # An empty sentinel with the maximum hash sorts last, keeping every search in bounds.
        self.hashes, self.numbers = np.array([2**64 - 1], np.uint64), np.zeros(
            1, np.int32
        )
        self.parts = self.ids = pa.array([b""], pa.large_binary())

    def _remember(self, hashes: np.ndarray, parts: pa.Array, ids: pa.Array) -> None:
        if len(self.parts) >= _CACHED_PARTS:
            self._forget()
        cacheable = np.flatnonzero(
            pc.binary_length(parts).to_numpy() <= _LONGEST_CACHED
        )
        cacheable = cacheable[np.argsort(hashes[cacheable])]
        positions = np.searchsorted(self.hashes, hashes[cacheable])
        self.hashes = np.insert(self.hashes, positions, hashes[cacheable])
        self.numbers = np.insert(
            self.numbers, positions, len(self.parts) + np.arange(len(cacheable))
        )
        self.parts = pa.concat_arrays([self.parts, parts.take(cacheable)])
        self.ids = pa.concat_arrays([self.ids, ids.take(cacheable)])

    def _of_text(self, text: bytes) -> bytes:
        return _pack_ids(
            self.tokenizer.encode(text.decode(), add_special_tokens=False).ids
        )

    def _of_part(self, part: bytes) -> bytes:
        if not part.decode().removeprefix(" ").isalpha():
            return self._of_text(part)
        byte_level_text, _ = codecs.charmap_decode(part, "strict", _BYTE_TO_UNICODE)
        return _pack_ids([token.id for token in self.merge(byte_level_text)])

    def of_texts(self, texts: pa.Array) -> pa.Array:
        return _map_bytes(self._of_text, texts)

    def of_parts(self, parts: pa.Array) -> pa.Array:
        data, offsets = to_raw_bytes(parts)
        hashes = TokenizedBatch(
            data, offsets[:-1], np.diff(offsets), np.array([len(parts)])
        ).hashes()
        candidates = self.numbers[np.searchsorted(self.hashes, hashes)]
        is_miss = pc.not_equal(self.parts.take(candidates), parts)
        new_parts = parts.filter(is_miss)
        new_ids = _map_bytes(self._of_part, new_parts)
        ids = pc.replace_with_mask(self.ids.take(candidates), is_miss, new_ids)
        self._remember(
            hashes[is_miss.to_numpy(zero_copy_only=False)], new_parts, new_ids
        )
        return ids


class Encoder:
    """Faster batch equivalent of `Tokenizer.encode(text, add_special_tokens=False).ids`.

    A plain byte-level tokenizer always starts a token at the last whitespace character before a
    word and ends one after the word's last letter. Texts are split at these boundaries so that each
    distinct word is tokenized once rather than on every occurrence. Other tokenizers fall back to
    encoding whole texts. The tokenizer file is read once and its contents are sent to the tasks.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        added_tokens = config["added_tokens"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        required_options = {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "use_regex": True,
        }
        self._cuts_at_words = (
            config["normalizer"] is None
            and required_options.items() <= pre_tokenizer.items()
            and all(
                re.fullmatch(r"<\|[a-z]+\|>", token["content"])
                for token in added_tokens
            )
            and not any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added_tokens
            )
        )

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_parts"}

    @cached_property
    def _parts(self) -> _TokenCache:
        return _TokenCache(self._definition)

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cuts_at_words:
            spaces, newlines = (
                np.flatnonzero(data[:-1] == ord(char)) for char in " \n"
            )
            is_boundary[spaces] = _STARTS_WORD[data[spaces + 1]]
            is_boundary[
                newlines[_STARTS_WORD[data[newlines + 1]]] + np.array([[0], [1]])
            ] = True
            # This range covers digits and most punctuation, but not the `|` in special tokens.
            punct_or_digits = np.flatnonzero(
                (data[1:] > ord(" ")) & (data[1:] < ord("A"))
            )
            is_boundary[punct_or_digits[_IS_LETTER[data[punct_or_digits]]] + 1] = True
            # Don't split at a text's last byte, where the lookahead reads into the next text.
            is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        data, offsets = to_raw_bytes(texts)
        boundaries = self._cuts(data, offsets)
        parts = from_raw_bytes(data, boundaries).dictionary_encode()
        tokenize = self._parts.of_parts if self._cuts_at_words else self._parts.of_texts
        ids, part_offsets = to_raw_bytes(tokenize(parts.dictionary).take(parts.indices))
        return (
            ids.view(np.uint32),
            np.diff(part_offsets[np.searchsorted(boundaries, offsets)]) // 4,
        )
