"""Encode text as token ids using the ``tokenizers`` library."""

from __future__ import annotations

import json
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from curbsignal.llm.words import split_words

# Word cache limits. Words that do not fit in the cache are re-encoded each time they are needed.
MAX_REMEMBERED_WORDS = 2**20
MAX_REMEMBERED_BYTES = 2**26

_ENCODE_AT_ONCE = 256
_IDS = pa.large_list(pa.uint32())
_PROBE = " It's  a\ttest,\nof 1234 words.\r\n\x0b\x0cÉté — 東京 (ΟΔΟΣ) don 't... "

# A plain word is Latin or Cyrillic letters followed by punctuation that cannot start a contraction.
_LETTERS = "".join(
    filter(
        str.isalpha,
        map(chr, [*range(0x130), *range(0x131, 0x250), *range(0x400, 0x460)]),
    )
)
_MARKS = string.punctuation.replace("'", "")
_PLAIN_WORD = re.compile(f"([{_LETTERS}]*)([{re.escape(_MARKS)}]*)")
# Normalizer and pre-tokenizer steps, and their regex patterns, that handle all plain words uniformly.
_UNIFORM_STEPS = {"Sequence", "NFC", "Lowercase", "ByteLevel", "Replace", "Split"}
_UNIFORM_PATTERNS = (
    r"\s+",
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",
)


class TextEncoder:
    """Equivalent to ``encode(text, add_special_tokens=False)`` without truncation or padding, plus ``end_id``.

    A tokenizer that discards whitespace encodes each word independently of its context. If a probe string
    confirms this, token ids are cached per word, since most words in a corpus repeat. Normalizing and
    pre-tokenizing a new word costs more than encoding it, so plain words go directly to the tokenizer's model.
    """

    def __init__(self, tokenizer: Tokenizer | str, end_id: int) -> None:
        """``tokenizer`` is a JSON string or a ``Tokenizer``; its truncation and padding are disabled in place."""
        self.tokenizer = (
            Tokenizer.from_str(tokenizer) if isinstance(tokenizer, str) else tokenizer
        )
        self.end_id = end_id
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        probe_ids, *word_ids = self._encode([_PROBE, *_PROBE.split()])
        self.by_word = np.array_equal(probe_ids, np.concatenate(word_ids))
        self._spelling = _build_char_mapping(self.tokenizer) if self.by_word else None
        self._remembered = pa.schema(
            {"word": pa.large_string(), "ids": _IDS}
        ).empty_table()

    def id_type(self) -> str:
        """Return the smallest NumPy dtype, 16- or 32-bit, that fits every token id."""
        return (
            "<u2"
            if max([self.end_id, *self.tokenizer.get_vocab().values()]) < 2**16
            else "<u4"
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if self.by_word:
            distinct_words, word_indices, starts = split_words(texts)
            id_lists = self._encode_words(
                pa.array(distinct_words, pa.large_string())
            ).take(word_indices)
        else:
            id_lists = pa.array(self._encode(texts.to_pylist()), _IDS)
            starts = np.arange(len(texts) + 1)
        ids = id_lists.flatten().to_numpy()
        bounds = id_lists.offsets.to_numpy()[starts]
        return np.insert(ids, bounds[1:], self.end_id), np.diff(bounds) + 1

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, using the cache where possible. ``words`` must be distinct."""
        positions = pc.index_in(self._remembered["word"], words)
        hit_indices = positions.drop_null().to_numpy()
        is_miss = np.ones(len(words), bool)
        is_miss[hit_indices] = False
        new_words = words.filter(is_miss)
        new_entries = pa.table(
            {
                "word": new_words,
                "ids": pa.chunked_array(self._encode_apart(new_words), _IDS),
            }
        )
        cached_ids = self._remembered["ids"].filter(positions.is_valid())
        id_lists = pa.chunked_array(
            cached_ids.chunks + new_entries["ids"].chunks, _IDS
        ).combine_chunks()

        free_slots = MAX_REMEMBERED_WORDS - len(self._remembered)
        if (
            free_slots
            and self._remembered.nbytes + new_entries.nbytes <= MAX_REMEMBERED_BYTES
        ):
            self._remembered = pa.concat_tables(
                [self._remembered, new_entries[:free_slots].combine_chunks()]
            )
        return id_lists.take(
            np.argsort(np.concatenate([hit_indices, np.flatnonzero(is_miss)]))
        )

    def _encode_apart(self, words: pa.Array) -> Iterator[pa.Array]:
        """Encode words one at a time, because batch encoding spawns threads that each keep their own cache."""
        tokenize = self.tokenizer.model.tokenize
        char_mapping = self._spelling

        def encode_word(word: str) -> list[int]:
            if not (match := char_mapping and _PLAIN_WORD.fullmatch(word)):
                return self.tokenizer.encode(word, add_special_tokens=False).ids
            return [
                token.id
                for group in match.groups()
                if group
                for token in tokenize(group.translate(char_mapping))
            ]

        for start in range(0, len(words), _ENCODE_AT_ONCE):
            batch = words[start : start + _ENCODE_AT_ONCE].to_numpy(
                zero_copy_only=False
            )
            yield pa.array(list(map(encode_word, batch)), _IDS)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        batches = (
            texts[start : start + _ENCODE_AT_ONCE]
            for start in range(0, len(texts), _ENCODE_AT_ONCE)
        )
        return [
            np.array(encoding.ids, np.uint32)
            for batch in batches
            for encoding in self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]


def _build_char_mapping(tokenizer: Tokenizer) -> dict[int, str] | None:
    """Map plain-word characters to model input, or return None unless letters and punctuation form one pre-token each."""
    steps = normalizer, pre_tokenizer = tokenizer.normalizer, tokenizer.pre_tokenizer
    if any(
        step is None or not _is_uniform(json.loads(step.__getstate__()))
        for step in steps
    ):
        return None
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if any(
        map(
            _PLAIN_WORD.fullmatch,
            [*added_tokens, *map(normalizer.normalize_str, added_tokens)],
        )
    ):
        return None

    def pre_tokenize(text: str) -> list[str]:
        return [
            pre_token
            for pre_token, _ in pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(text)
            )
        ]

    char_mapping = {
        ord(character): "".join(pre_tokenize(character))
        for character in _LETTERS + _MARKS
    }
    expected = [_LETTERS.translate(char_mapping), _MARKS.translate(char_mapping)]
    return char_mapping if pre_tokenize(_LETTERS + _MARKS) == expected else None


def _is_uniform(step: dict) -> bool:
    nested_steps = step.get("normalizers", step.get("pretokenizers", []))
    has_known_pattern = (
        "pattern" not in step or step["pattern"].get("Regex") in _UNIFORM_PATTERNS
    )
    return (
        step["type"] in _UNIFORM_STEPS
        and has_known_pattern
        and all(map(_is_uniform, nested_steps))
    )
