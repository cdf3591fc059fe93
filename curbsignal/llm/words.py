"""Vectorised tokenisation and hashing for operators that process Arrow batches."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SLICE_BYTES = 2**22

_NON_WHITESPACE_MASK = np.array([not bytes([byte]).isspace() for byte in range(256)])
_TERM_BYTE_MASK = np.array(
    [byte > 127 or bytes([byte]).isalnum() for byte in range(256)]
)
# Matches a character from a script written without spaces, or non-ASCII whitespace or punctuation.
_UNICODE_BREAK_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])|[^\x00-\x7F\pL\pN\pM]"
)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens: text ``i`` is ``distinct[code]`` for each of ``codes[starts[i]:starts[i + 1]]``."""

    distinct: list[bytes]
    codes: np.ndarray
    starts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        return np.fromiter(
            map(xxhash.xxh64_intdigest, self.distinct), np.uint64, len(self.distinct)
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def with_end_marks(self) -> TokenizedTexts:
        """Return a copy with an empty token appended to each text as an end marker."""
        codes = np.insert(self.codes, self.starts[1:], len(self.distinct))
        return TokenizedTexts(
            [*self.distinct, b""], codes, self.starts + np.arange(len(self.starts))
        )


def split_words(
    texts: pa.Array, byte_mask: np.ndarray = _NON_WHITESPACE_MASK
) -> TokenizedTexts:
    """Split texts into runs of bytes allowed by ``byte_mask``. By default, split on ASCII whitespace."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]

    in_word = np.frombuffer(data.tobytes().translate(byte_mask.tobytes()), bool)
    prev_in_word = np.concatenate([[False], in_word])
    prev_in_word[offsets] = False
    is_word_start = in_word & ~prev_in_word[:-1]
    word_bytes = data[in_word]
    word_offsets = np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(word_bytes)]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(word_offsets) - 1, buffers
    ).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
    return TokenizedTexts(
        vocabulary,
        encoded.indices.to_numpy(),
        np.searchsorted(np.flatnonzero(is_word_start), offsets),
    )


def split_terms(texts: pa.Array) -> TokenizedTexts:
    """Split texts into alphanumeric terms, normalised to ignore case, punctuation and spacing."""
    words = split_words(
        pc.ascii_lower(
            pc.replace_substring_regex(texts, _UNICODE_BREAK_PATTERN, r" \1 ")
        ),
        _TERM_BYTE_MASK,
    )
    return words._replace(
        distinct=[
            word if word.isascii() else _normalize_word(word) for word in words.distinct
        ]
    )


def _normalize_word(word: bytes) -> bytes:
    return unicodedata.normalize("NFKC", word.decode()).casefold().encode()


def hash_columns(columns: list[np.ndarray] | np.ndarray, seed: int = 0) -> np.ndarray:
    """Combine unsigned integer columns into one 64-bit hash per row, using the SplitMix64 constants."""
    hashes = np.full(1, seed, np.uint64)
    for column in columns:
        hashes = (hashes + np.uint64(0x9E3779B97F4A7C15)) ^ column
        hashes *= np.uint64(0xBF58476D1CE4E5B9)
        hashes ^= hashes >> np.uint64(27)
        hashes *= np.uint64(0x94D049BB133111EB)
        hashes ^= hashes >> np.uint64(31)
    return hashes


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of whole texts, about ``target_bytes`` per slice, to bound a task's memory usage."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    _, slice_starts = np.unique(
        (np.cumsum(lengths) - lengths) // target_bytes, return_index=True
    )
    bounds = [*slice_starts.tolist(), len(texts)]
    return map(slice, bounds, bounds[1:])


def apply_text_udf(
    func: Callable[[pa.Array], Mapping[str, object]], schema: str, text: Column
) -> Column:
    """Apply ``func`` to slices of ``text`` in an Arrow UDF and return its columns as a struct of ``schema``."""
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [func(texts[text_slice]) for text_slice in slices(texts)]
        columns = [
            [pa.array(result[field.name], field.type) for result in results]
            for field in fields
        ]
        return pa.StructArray.from_arrays(
            [pa.concat_arrays(column) for column in columns], fields=fields
        )

    return F.arrow_udf(process_batch, return_type)(text)
