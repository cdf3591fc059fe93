"""Near-duplicate detection with SimHash (Charikar, 2002), using a Gray-order index to find matches."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbsignal.llm.components import connected_components
from curbsignal.llm.gray_index import find_near_duplicate_edges
from curbsignal.llm.rows import fetch_rows_by_key, row_key, sanitized_text
from curbsignal.llm.words import apply_text_udf
from curbsignal.operators.joins import join_with_lookup
from curbsignal.scratch import materialize

HASH_SEED = 42

# Long texts are processed in chunks that end on word boundaries.
_CHUNK_PATTERN = re.compile(rb"(?s).{1,262144}\S*")


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the 64-bit SimHash of a UTF-8 text as a signed integer.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles, counting duplicates. Words
    are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than ``shingle_words`` words is
    treated as one shingle, and a text with no words hashes to 0.
    """
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its group).

    Groups are the connected components formed by linking fingerprints within Hamming distance
    ``max_distance``. Null and empty texts have fingerprint 0 and are matched like any other. A group's id is
    null only if all of its ids are null. Fingerprints are deduplicated before the search, which misses no edges.
    """
    fingerprints, representatives = _group(docs, shingle_words, max_distance)
    members = join_with_lookup(
        fingerprints.select("key.doc_id", "fingerprint"),
        representatives,
        ["fingerprint"],
        "inner",
    )
    return members.select(
        "doc_id", "fingerprint", F.col("key.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each group of :func:`near_duplicate_groups`.

    Null ids sort last, and ties are broken by a hash of the row.
    """
    _, representatives = _group(docs, shingle_words, max_distance)
    return fetch_rows_by_key(representatives.select("key").distinct(), docs)


def _group(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return two mappings: row key to fingerprint, and fingerprint to the smallest key in its group."""
    if shingle_words < 1 or max_distance < 0:
        raise ValueError(
            "shingle_words must be at least 1, and max_distance at least 0."
        )
    simhash = apply_text_udf(
        partial(_fingerprint_batch, shingle_words), "fingerprint long", sanitized_text()
    ).fingerprint
    fingerprints = materialize(
        docs.select(row_key(docs).alias("key"), simhash.alias("fingerprint")),
        "fingerprints",
    )
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("key")), "distinct"
    )

    roots = connected_components(find_near_duplicate_edges(distinct, max_distance))
    components = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return fingerprints, _select_representatives(
        components.withColumn("root", F.coalesce("root", "fingerprint"))
    )


def _select_representatives(components: DataFrame) -> DataFrame:
    """Map each ``fingerprint`` to the smallest ``key`` among the rows with the same ``root``."""
    min_keys = components.groupBy("root").agg(F.min("key").alias("key"))
    return join_with_lookup(components.drop("key"), min_keys, ["root"], "inner").select(
        "fingerprint", "key"
    )


def _fingerprint_batch(shingle_words: int, texts: pa.Array) -> dict[str, list[int]]:
    encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return {"fingerprint": [fingerprint(text, shingle_words) for text in encoded]}


def _shingles(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    words, has_full_shingle = [], False
    for chunk in _CHUNK_PATTERN.finditer(text):
        words = (
            words[max(0, len(words) - shingle_words + 1) :] + chunk[0].lower().split()
        )
        has_full_shingle |= len(words) >= shingle_words
        yield map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
    if words and not has_full_shingle:
        yield iter([b" ".join(words)])
