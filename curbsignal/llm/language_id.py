"""Compression-based language identification: a text compresses best with a dictionary of its own language."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbsignal.functions.expressions import nested_literal, deterministic_rand
from curbsignal.llm.rows import sanitized_text, expand_struct
from curbsignal.llm.words import apply_text_udf
from curbsignal.operators.ranking import top_k_per_group

UNDETERMINED = "und"

_EXCERPT_CHARS = 256

# A long text would mostly compress against itself. Chunking makes every part depend equally on the dictionary.
_CHUNK_BYTES = 512


def train_dictionaries(
    docs: DataFrame, excerpts_per_language: int = 512, max_languages: int = 500
) -> dict[str, bytes]:
    """Build a raw-content compression dictionary for each ``lang`` value, most frequent language first.

    Each dictionary concatenates excerpts taken at random offsets from up to ``excerpts_per_language``
    documents, sampled by text hash; duplicate texts contribute one excerpt. Rows with a null language or
    no letters are ignored. Only the ``max_languages`` most frequent languages are included.
    """
    labelled_df = docs.select(
        F.col("lang").cast("string").alias("lang"), sanitized_text().alias("text")
    )
    labelled_df = labelled_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    sample_key = deterministic_rand("text")
    lang_counts_df = labelled_df.groupBy("lang").agg(
        F.count("*").alias("rows"), F.approx_count_distinct(sample_key).alias("texts")
    )
    top_languages = lang_counts_df.orderBy(F.desc("rows"), "lang").take(max_languages)
    excerpts = {row.lang: [] for row in top_languages}

    # Before the shuffle, filter out texts whose sample key is far too large to be selected.
    thresholds = {
        row.lang: (2 * excerpts_per_language + 100) / row.texts for row in top_languages
    }
    start = 1 + deterministic_rand("text", seed=1) * F.greatest(
        F.length("text") - _EXCERPT_CHARS, F.lit(0)
    )
    excerpt = F.substring("text", start.cast("int"), F.lit(_EXCERPT_CHARS))
    candidates_df = labelled_df.filter(
        sample_key
        < F.try_element_at(
            nested_literal(thresholds, "map<string, double>"), F.col("lang")
        )
    )
    candidates_df = candidates_df.select(
        "lang", excerpt.alias("excerpt"), sample_key.alias("draw")
    )
    sampled_df = top_k_per_group(
        candidates_df.distinct(), ["lang"], ["draw", "excerpt"], excerpts_per_language
    )
    for row in sorted(sampled_df.collect(), key=lambda row: row.rank):
        excerpts[row.lang].append(row.excerpt)
    return {lang: " ".join(texts).encode() for lang, texts in excerpts.items()}


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Predict each document's language from the dictionary that compresses its full text best.

    Adds ``closest_lang``, the best match (ties go to the earlier dictionary); ``margin``, the fraction of
    bytes saved relative to the second-best match, from 0 to 1; and ``lang_pred``, the best match, or
    ``und`` if the margin is below ``min_margin``. A single language is compared against an empty
    dictionary. Both language columns are ``und`` and the margin is 0 if a text is null or has no letters,
    or if there are no dictionaries.
    """
    schema = "closest_lang string, margin double, lang_pred string"
    return expand_struct(
        docs,
        apply_text_udf(
            _LanguageIdentifier(dict(dictionaries), min_margin),
            schema,
            sanitized_text(),
        ),
    )


class _LanguageIdentifier:
    """Batch language classifier that initialises its compressors once per task."""

    def __init__(self, dictionaries: dict[str, bytes], min_margin: float) -> None:
        self.dictionaries = dictionaries
        self.min_margin = min_margin
        self.compressors = []

    def __call__(self, texts: pa.Array) -> dict[str, np.ndarray]:
        contents = [*self.dictionaries.values(), b"", b""][
            : max(len(self.dictionaries), 2)
        ]
        self.compressors = self.compressors or [
            _build_compressor(content) for content in contents
        ]
        encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        sizes = np.array(
            [
                [_compressed_size(text, compressor) for text in encoded]
                for compressor in self.compressors
            ]
        )

        languages = np.array(list(self.dictionaries) or [UNDETERMINED], object)
        best_index = sizes[: len(languages)].argmin(axis=0)
        best_size = sizes[best_index, np.arange(len(texts))]
        second_best_size = np.sort(sizes, axis=0)[1]
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        margin = np.where(has_letters, 1 - best_size / second_best_size, 0.0)
        closest_lang = np.where(has_letters, languages[best_index], UNDETERMINED)
        predicted_lang = np.where(margin >= self.min_margin, closest_lang, UNDETERMINED)
        return {
            "closest_lang": closest_lang,
            "margin": margin,
            "lang_pred": predicted_lang,
        }


def _compressed_size(text: bytes, compressor: zstandard.ZstdCompressor) -> int:
    chunks = (
        text[start : start + _CHUNK_BYTES]
        for start in range(0, len(text) or 1, _CHUNK_BYTES)
    )
    return sum(map(len, map(compressor.compress, chunks)))


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor with a four-byte minimum match that omits the magic number and content size."""
    parameters = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=21,
        hash_log=17,
        chain_log=17,
        search_log=3,
        min_match=4,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content.ljust(8), zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
