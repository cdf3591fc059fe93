"""Test Elias-Fano encoding, tokenization and lossless round trips through the token files."""

import math
import os
import random
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from curbsignal.llm import token_files, tokenizing
from curbsignal.llm.elias_fano import EliasFano
from curbsignal.llm.token_files import TokenPartReader, read_tokens, write_tokens
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    build_edge_case_rows,
    add_conflicting_columns,
)
from tests.support import create_df

WORD_BPE, BYTE_BPE = (
    os.path.join(os.environ["TOKENIZER_DIR"], name)
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json")
)


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 50)))
@example([7] * 1_000)
@example([*range(700), *range(2**50, 2**50 + 700)])
def test_select_returns_every_value(values):
    encoded = EliasFano.encode(np.array(sorted(values), np.int64))
    assert encoded.select(np.arange(len(values))[::-1]).tolist() == sorted(
        values, reverse=True
    )
    with pytest.raises(IndexError):
        encoded.select([len(values)])


def test_encoded_offsets_use_near_optimal_space():
    offsets = np.cumsum(np.random.default_rng(1).integers(1, 2_000, 50_000))
    bits_per_offset = (
        8 * sum(array.nbytes for array in EliasFano.encode(offsets)) / len(offsets)
    )
    assert bits_per_offset < math.log2(1_000) + 2.2
    with pytest.raises(ValueError, match="never fall"):
        EliasFano.encode(offsets[::-1])


@pytest.mark.parametrize(("file", "by_word"), [(WORD_BPE, True), (BYTE_BPE, False)])
def test_word_cache_preserves_token_ids(monkeypatch, file, by_word):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_WORDS", 50)
    fragments = [*"aB1'.,! \n\t\x0b\x1c\x85 ́İΣ東🙂", "'s", "the", "<|endoftext|>"]
    texts = ["".join(random.Random(n).choices(fragments, k=n % 40)) for n in range(500)]
    encoder = tokenizing.TextEncoder(Path(file).read_text(), 1)
    tokenizer = Tokenizer.from_file(file)
    assert encoder.by_word == by_word
    for batch in (texts[:250], texts):
        token_ids, lengths = encoder.encode(pa.array(batch))
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in batch
        ]
        assert [
            doc_tokens.tolist()
            for doc_tokens in np.split(token_ids, np.cumsum(lengths)[:-1])
        ] == expected


@pytest.mark.parametrize("change", [None, "added word", "respelling"])
def test_simple_words_skip_preprocessing_only_when_token_ids_are_unchanged(change):
    tokenizer = Tokenizer.from_file(WORD_BPE)
    if change == "added word":
        tokenizer.add_tokens(["olou"])
    if change == "respelling":
        tokenizer.normalizer = normalizers.Sequence(
            [normalizers.Lowercase(), normalizers.Replace("our", "or")]
        )
    encoder = tokenizing.TextEncoder(tokenizer, 1)
    letters = tokenizing._LETTERS
    punctuation = tokenizing._MARKS
    assert (encoder._spelling is not None) == (change is None)

    rng = random.Random(4)
    words = [
        "".join(rng.choices(letters, k=n % 7) + rng.choices(punctuation, k=n % 4))
        for n in range(3_000)
    ]
    text = " ".join(
        [
            "Colour!",
            "a<|endoftext|>",
            *words,
            *(a + b for a in letters + punctuation for b in punctuation),
        ]
    )
    expected = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
    assert encoder.encode(pa.array([text]))[0].tolist() == expected


def test_word_cache_has_small_memory_footprint():
    encoder = tokenizing.TextEncoder(Path(WORD_BPE).read_text(), 1)
    texts = pa.array([" ".join(map(str, range(20_000)))])
    encoder.encode(pa.array(["first"]))
    baseline_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    encoder.encode(texts)
    retained_bytes = (
        tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - baseline_bytes
    )
    tracemalloc.stop()
    assert retained_bytes < 60 * 20_000


@pytest.mark.parametrize("room", [0, 2**26])
def test_blank_texts_and_cache_overflow_preserve_token_ids(monkeypatch, room):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_BYTES", room)
    encoder = tokenizing.TextEncoder(Path(WORD_BPE).read_text(), 1)
    tokenizer = Tokenizer.from_file(WORD_BPE)
    for text in [
        "",
        " \n",
        "\xa0",
        "one \xa0 two " + "long" * 500,
        "two one \u2003",
        "one",
        "",
    ]:
        expected = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        assert [array.tolist() for array in encoder.encode(pa.array([text]))] == [
            expected,
            [len(expected)],
        ]


def test_worker_reuses_tokenizer_across_parts(spark, tmp_path, monkeypatch):
    class ReuseTrackingEncoder(tokenizing.TextEncoder):
        """Encoder that uses end token ID 2 if an earlier task has already used its tokenizer."""

        def encode(self, texts):
            self.end_id = 1 if self.tokenizer.token_to_id("<used>") is None else 2
            self.tokenizer.add_tokens(["<used>"])
            return super().encode(texts)

    monkeypatch.setattr(token_files, "TextEncoder", ReuseTrackingEncoder)
    docs_df = spark.range(600).selectExpr("id AS doc_id", "'a word' AS text")
    write_tokens(docs_df, str(tmp_path), WORD_BPE, 1, part_bytes=420)
    assert any(2 in np.fromfile(part, "<u2") for part in tmp_path.glob("*.ids"))


@pytest.mark.parametrize(("end_id", "id_type"), [(1, "<u2"), (70_000, "<u4")])
def test_edge_case_rows_round_trip_in_doc_id_order_across_parts(
    spark, tmp_path, end_id, id_type
):
    rows = build_edge_case_rows()
    tokenizer = Tokenizer.from_file(WORD_BPE)
    path = str(tmp_path)
    (tmp_path / "part-00000-abandoned.ids").write_bytes(b"left by a lost executor")
    docs_df = add_conflicting_columns(create_df(spark, DOCUMENT_SCHEMA, rows))
    manifest = write_tokens(docs_df, path, WORD_BPE, end_id, part_bytes=150_000)
    assert len(manifest["parts"]) > 2 and (
        manifest["id_type"],
        manifest["documents"],
    ) == (id_type, len(rows))

    stored_rows = read_tokens(spark, path).orderBy("start").collect()
    token_ids = [np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows]
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id])
        for doc_id, text, _, _ in rows
    ]
    assert sorted(
        map(repr, zip((row.doc_id for row in stored_rows), token_ids))
    ) == sorted(map(repr, expected))
    assert [row.doc_id for row in stored_rows] == sorted(
        (row[0] for row in rows), key=lambda n: (n is None, n)
    )
    assert [row.start + row.n_tokens for row in stored_rows] == np.cumsum(
        list(map(len, token_ids))
    ).tolist()

    readers = [
        TokenPartReader(path, part["name"], id_type) for part in manifest["parts"]
    ]
    assert [
        reader[n].tolist() for reader in readers for n in range(len(reader))
    ] == token_ids
    assert np.concatenate(
        [np.fromfile(reader.ids_file, id_type) for reader in readers]
    ).tolist() == sum(token_ids, [])


def test_writes_empty_corpus_and_rejects_existing_output(spark, tmp_path):
    docs_df = create_df(spark, DOCUMENT_SCHEMA, [])
    assert write_tokens(docs_df, str(tmp_path), WORD_BPE, 1)["tokens"] == 0
    assert read_tokens(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_tokens(docs_df, str(tmp_path), WORD_BPE, 1)
