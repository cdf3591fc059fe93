"""Store a corpus as a flat array of token ids with Elias-Fano encoded document boundaries.

The output directory contains ``manifest.json`` and the parts it lists, in order:

- ``<part>.ids``: the part's token ids, as raw little-endian 16- or 32-bit integers;
- ``<part>.index``: the Elias-Fano encoded start offsets and ids of its documents.

Each boundary takes about 2 + log2(mean length) bits, compared with 64 in a plain offset table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbsignal.execution import choose_partition_count
from curbsignal.filesystem import Location
from curbsignal.llm import array_files
from curbsignal.llm.elias_fano import EliasFano
from curbsignal.llm.rows import sanitized_text
from curbsignal.llm.tokenizing import TextEncoder
from curbsignal.llm.words import slices

MANIFEST = "manifest.json"

_MIN_PART_BYTES = 2**20
_IDS_PER_BATCH = 2**21
_DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    part_bytes: int = 2**28,
) -> dict:
    """Tokenize each text, append ``end_id``, write the token ids to a new directory and return the manifest.

    Documents are sorted by ascending ``doc_id``, nulls last, with ties broken by a hash of the text. Duplicate
    rows are all written. A null or empty text produces only ``end_id``. Each part is a range partition of
    about ``part_bytes`` of text. The manifest is written last and lists only parts from completed tasks,
    so files left by interrupted attempts are ignored.
    """
    spark = docs.sparkSession
    manifest_file = Location(spark, path) / MANIFEST
    if manifest_file.exists():
        raise FileExistsError(f"{path} already holds token files.")
    encoder = TextEncoder(Path(tokenizer_file).read_text(encoding="utf-8"), end_id)
    id_type = encoder.id_type()

    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text().alias("text"))
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    sort_cols = [F.asc_nulls_last("doc_id"), F.col("digest"), F.col("tie")]
    keyed = texts.withColumns(
        {"digest": F.xxhash64("text"), "tie": F.spark_partition_id()}
    )
    num_parts = choose_partition_count(
        spark, total_bytes, min(_MIN_PART_BYTES, part_bytes), part_bytes
    )
    ordered = (
        keyed.repartitionByRange(num_parts, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select("doc_id", "text")
    )
    # Broadcast the tokenizer so each worker loads it once. Loading it per task would leak its word cache.
    tokenizer = spark.sparkContext.broadcast(encoder.tokenizer)
    write_part = partial(_write_part, path, tokenizer, end_id, id_type)
    part_stats = ordered.mapInArrow(
        write_part, "number long, name string, documents long, tokens long"
    ).collect()
    tokenizer.destroy()

    manifest = {
        "id_type": id_type,
        "end_id": end_id,
        "documents": 0,
        "tokens": 0,
        "parts": [],
    }
    for _, name, num_docs, num_tokens in sorted(part_stats):
        manifest["parts"].append(
            {"name": name, "documents": num_docs, "start": manifest["tokens"]}
        )
        manifest["documents"] += num_docs
        manifest["tokens"] += num_tokens
    manifest_file.write_text(json.dumps(manifest))
    return manifest


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read each stored document's ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``.

    ``ids`` contains little-endian unsigned 32-bit integers; decode it with ``numpy.frombuffer(ids, "<u4")``.
    """
    manifest = json.loads((Location(spark, path) / MANIFEST).read_text())
    part_indices = spark.range(
        len(manifest["parts"]), numPartitions=max(1, len(manifest["parts"]))
    )
    return part_indices.mapInArrow(partial(_read_parts, path, manifest), _DOCUMENTS)


class TokenPartReader:
    """Random-access reader for the documents in one part, indexed from 0. Does not require a Spark session."""

    def __init__(self, path: str, name: str, id_type: str) -> None:
        self.ids_file = f"{path}/{name}.ids"
        self.id_type = np.dtype(id_type)
        arrays = array_files.read_arrays(f"{path}/{name}.index")
        self.bounds, self.doc_ids = (
            EliasFano(*(arrays[f"{sequence}_{field}"] for field in EliasFano._fields))
            for sequence in ("bounds", "doc_ids")
        )

    def __len__(self) -> int:
        return self.bounds.length - 1

    def __getitem__(self, number: int) -> np.ndarray:
        return self.ids(*self.bounds.select([number, number + 1]))

    def ids(self, start: int, end: int) -> np.ndarray:
        """Read the token ids in the offset range ``[start, end)`` of this part."""
        with array_files.open_for_reading(self.ids_file) as file:
            data = file.read_at(
                (end - start) * self.id_type.itemsize, start * self.id_type.itemsize
            )
        return np.frombuffer(data, self.id_type)


def _write_part(
    path: str,
    tokenizer: Broadcast,
    end_id: int,
    id_type: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    name = f"part-{partition_id:05d}-{uuid.uuid4().hex[:12]}"
    encoder = TextEncoder(tokenizer.value, end_id)
    lengths = [np.zeros(1, np.int64)]
    doc_ids = [np.zeros(0, np.int64)]
    with array_files.create(f"{path}/{name}.ids") as file:
        for batch in batches:
            doc_ids.append(batch["doc_id"].drop_null().to_numpy().copy())
            for row_slice in slices(batch["text"]):
                ids, token_counts = encoder.encode(batch["text"][row_slice])
                file.write(ids.astype(id_type).tobytes())
                lengths.append(token_counts)

    bounds = np.cumsum(np.concatenate(lengths))
    sequences = {
        "bounds": EliasFano.encode(bounds),
        "doc_ids": EliasFano.encode(np.concatenate(doc_ids)),
    }
    arrays = {
        f"{sequence}_{field}": array
        for sequence, encoded in sequences.items()
        for field, array in encoded._asdict().items()
    }
    array_files.write_arrays(f"{path}/{name}.index", arrays)
    stats = {
        "number": partition_id,
        "name": name,
        "documents": len(bounds) - 1,
        "tokens": int(bounds[-1]),
    }
    yield pa.RecordBatch.from_pylist([stats])


def _read_parts(
    path: str, manifest: dict, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in (
        manifest["parts"][index]
        for batch in batches
        for index in batch["id"].to_pylist()
    ):
        reader = TokenPartReader(path, entry["name"], manifest["id_type"])
        bounds = reader.bounds.select(np.arange(len(reader) + 1))
        non_null_ids = pa.array(reader.doc_ids.select(np.arange(reader.doc_ids.length)))
        doc_ids = pa.concat_arrays(
            [non_null_ids, pa.nulls(len(reader) - len(non_null_ids), pa.int64())]
        )
        split_points = [
            *np.unique(bounds[:-1] // _IDS_PER_BATCH, return_index=True)[1].tolist(),
            len(reader),
        ]
        for start, end in zip(split_points, split_points[1:]):
            offsets = bounds[start : end + 1]
            buffers = (4 * (offsets - offsets[0])).astype(np.int32), reader.ids(
                offsets[0], offsets[-1]
            ).astype("<u4")
            ids = pa.Array.from_buffers(
                pa.binary(), end - start, [None, *map(pa.py_buffer, buffers)]
            )
            columns = [
                doc_ids[start:end],
                offsets[:-1] + entry["start"],
                np.diff(offsets),
                ids,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
