"""Test readers, writers and the incremental table. All malformed records are synthetic."""

import json
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import example, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from curbsignal.execution import run_concurrently
from curbsignal.scratch import materialize, scratch_scope, get_shared_folder
from curbsignal.sources.files import read_csv, write_csv
from curbsignal.sources.folders import InputFolder
from curbsignal.sources.incremental import IncrementalTable
from curbsignal.sources.raw import MAX_EXTRA_COLUMNS, filter_malformed
from curbsignal.sources.request_exports import parse_exports
from curbsignal.sources.review_feed import parse_review_feed
from curbsignal.sources.schemas import CHECKINS, REVIEWS, SERVICE_REQUESTS
from tests.support import create_df, settings


@hypothesis_settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.none() | st.text(',"\\\n\r\t #a0é🙂\ufeff'), min_size=20, max_size=40)
)
@example(["\r\n", "\r", "a\rb", '""', " ", "#", "\\", "null", "", None])
def test_csv_round_trip_preserves_values_except_empty_strings(
    spark, tmp_path_factory, texts
):
    timestamp = datetime(2025, 3, 9, 2, 30, 0, 123_456)
    df = create_df(
        spark,
        "text string, place int, list array<string>, nested struct<a: string>, x double, at timestamp_ntz",
        [
            (text, index, [text], {"a": text}, 0.1 + 0.2, timestamp)
            for index, text in enumerate(texts)
        ],
    )
    path = str(tmp_path_factory.mktemp("csv"))
    write_csv(df, path)
    write_csv(df, path)
    expected_df = df.withColumn("text", F.nullif("text", F.lit("")))
    assert (
        read_csv(spark, path, df.schema).orderBy("place").collect()
        == expected_df.collect()
    )


@pytest.mark.parametrize(
    ("source", "file_format"), [(SERVICE_REQUESTS, "csv"), (REVIEWS, "json")]
)
def test_raw_text_files_match_source_tables(
    spark, odd_city, tmp_path, source, file_format
):
    table_folder = InputFolder(spark, odd_city)
    text_folder = InputFolder(spark, tmp_path)
    table_folder.copy_as_text(source, file_format, text_folder)
    original_df = table_folder.read(source)
    copy_df = text_folder.read(source)
    assert copy_df.schema == original_df.schema
    assert (
        copy_df.count() == original_df.count()
        and copy_df.exceptAll(original_df).isEmpty()
    )


def test_csv_columns_are_resolved_by_name_and_rows_numbered_in_file_order(
    spark, tmp_path
):
    (tmp_path / "checkins.csv").write_bytes(
        b' Date ,Business ID,Zip\r\n"a\r\nb",007,08102\r\n"",,1\r\n'
    )
    df = InputFolder(spark, tmp_path).read(CHECKINS).orderBy("line_no").drop("line_no")
    assert df.columns == ["date", "business_id", "zip"]
    assert df.collect() == [("a\nb", "007", "08102"), ("", None, "1")]
    assert (
        InputFolder(spark, tmp_path).read(CHECKINS, ["1"]).dropna(subset="zip").count()
        == 1
    )


def test_line_numbers_are_sequential_across_json_files_and_splits(spark, tmp_path):
    folder = tmp_path / "checkins.json"
    folder.mkdir()
    for filename, business_ids in {
        "a.json": range(100),
        "b.json": range(100, 900),
    }.items():
        lines = [
            json.dumps({"Business Id": str(business_id), "date": "x"})
            for business_id in business_ids
        ]
        (folder / filename).write_text("\n".join(lines))
    (folder / "c.json").write_text('{"Business Id": "900", "rare": {"a": [1]}}')
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        rows = InputFolder(spark, tmp_path).read(CHECKINS).orderBy("line_no").collect()
    assert [int(row.business_id) for row in rows] == list(range(901))
    assert [row.line_no for row in rows] == list(range(1, 902))
    assert json.loads(rows[-1].rare) == {"a": [1]}


def test_json_reader_handles_schema_drift_and_key_name_variants(spark, tmp_path):
    review = {
        "review_id": "r",
        "business_id": "b",
        "stars": 1,
        "text": "plain",
        "date": None,
    }
    drifted = {
        " Review ID": "s",
        "Business Id": "b",
        "STARS": "2",
        "text": None,
        "Text": "respelt",
        "useful": 7,
    }
    (tmp_path / "reviews.json").write_text(
        "\n".join(map(json.dumps, [review] * 500 + [drifted]))
    )
    df = InputFolder(spark, tmp_path).read(REVIEWS).orderBy("line_no")
    last_two = df.select("line_no", "review_id", "stars", "text", "useful").tail(2)
    assert last_two == [(500, "r", 1, "plain", None), (501, "s", 2, "respelt", 7)]


def test_excess_json_keys_are_stored_in_other_fields(spark, tmp_path):
    checkins = [
        {"business_id": "b", "date": "d", "tip": "t", f"junk{n}": n, "a.b": ""}
        for n in range(12_000)
    ]
    (tmp_path / "checkins.json").write_text("\n".join(map(json.dumps, checkins)))
    (last_row,) = (
        InputFolder(spark, tmp_path).read(CHECKINS).filter("line_no = 12000").collect()
    )
    assert len(last_row) == 4 + MAX_EXTRA_COLUMNS and last_row.tip == "t"
    other_fields = {
        field["key"]: field["value"] for field in json.loads(last_row.other_fields)
    }
    assert other_fields == {"junk11999": "11999", "a.b": ""}


@pytest.mark.parametrize(
    ("name", "header", "good", "broken"),
    [
        ("checkins.csv", "business_id,date\n", "b,d", ["Total rows: 1", "a,b,c"]),
        (
            "checkins.json",
            "\n",
            '{"business_id": "b", "date": "d"}',
            ['{"business_id": "cut', "{} x"],
        ),
    ],
)
def test_malformed_records_are_quarantined_with_line_numbers(
    spark, tmp_path, name, header, good, broken
):
    (tmp_path / name).write_text(header + "\n".join([broken[0], good, broken[1]]))
    folder = InputFolder(spark, tmp_path)
    assert (
        folder.read(CHECKINS).collect() == [(2, "b", "d")]
        and folder.read(CHECKINS).count() == 1
    )
    assert sorted(
        filter_malformed(folder.records(CHECKINS), "line_no").collect()
    ) == list(zip([1, 3], broken))


def test_single_line_csv_is_split_across_partitions(spark, tmp_path):
    lines = ["business_id,date", *(f'{n},"a,b"' for n in range(1, 900))]
    (tmp_path / "checkins.csv").write_text("\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        df = InputFolder(spark, tmp_path, single_line_csv=True).read(CHECKINS)
        assert df.select(F.spark_partition_id()).distinct().count() > 5
        assert sorted(df.collect()) == [(n, str(n), "a,b") for n in range(1, 900)]


def test_word_lists_fall_back_to_built_in_defaults(spark, tmp_path):
    folder = InputFolder(spark, tmp_path)
    assert "the" in folder.stop_words() and folder.lexicon()["awful"].weight < 0
    (tmp_path / "stop_words.csv").write_text("word\nb\na\n")
    assert folder.stop_words() == ["a", "b"]
    with pytest.raises(ValueError, match="at most 1 stop words"):
        folder.stop_words(max_size=1)


def test_errors_list_missing_files_and_columns(spark, tmp_path):
    folder = InputFolder(spark, tmp_path)
    with pytest.raises(FileNotFoundError, match="reviews.json"):
        folder.read(REVIEWS)
    (tmp_path / "reviews.json").write_text(
        '{"review_id": "r", "business_id": "b", "date": null}'
    )
    with pytest.raises(ValueError, match="lacks required columns: stars, text"):
        folder.read(REVIEWS)


def test_parse_exports_handles_valid_and_malformed_records(spark):
    cases = {
        ('"SUBJECT", Service Request Id ', '"a, ""b""\n\\",007'): (
            True,
            7,
            'a, "b"\n\\',
        ),
        ("service_request_id,subject", "1.0, NA "): (True, None, " NA "),
        ("subject,unknown", '"",'): (True, None, None),
        ("subject", '5" pipe'): (True, None, '5" pipe'),
        ("subject", '"' + '""' * 100_000 + '"'): (True, None, '"' * 100_000),
        ("service_request_id,subject", '1,"a,""x"""b"c'): (True, 1, 'a,"x"b"c'),
        ("subject,lat", 'a,"open""'): (False, None, None),
        ("subject,lat", 'a,b,"open'): (False, None, None),
        ("subject,lat", "a"): (False, None, None),
        ("subject, SUBJECT", "a,b"): (False, None, None),
        ("subject", ""): (False, None, None),
        ("subject", None): (False, None, None),
    }
    parsed_df = parse_exports(create_df(spark, "header string, record string", cases))
    rows = parsed_df.select(
        "header", "record", "is_valid", "service_request_id", "subject"
    ).collect()
    assert {row[:2]: row[2:] for row in rows} == cases


def test_parse_review_feed_handles_valid_and_malformed_payloads(spark):
    null_fields = (None, None, None)
    cases = {
        '{"stars": "4.5", "text": " Caf\\u00e9\\n", "date": "2026-01-02 03:04:05"}': (
            True,
            4.5,
            " Café\n",
            datetime(2026, 1, 2, 3, 4, 5),
        ),
        '{"stars": "five", "text": [1,{}], "date": "2026-01-02"}': (
            True,
            None,
            "[1,{}]",
            None,
        ),
        '{"Stars": 1, "device": {"text": "inner"}, "stars": 1e999}': (
            True,
            *null_fields,
        ),
    }
    malformed = [
        '{"stars": 1',
        '{"stars": 1} x',
        '{"stars": NaN}',
        '{"stars": 1}]',
        "[{}]",
        "7",
        " ",
        None,
    ]
    cases |= dict.fromkeys(malformed, (False, *null_fields))
    parsed_df = parse_review_feed(create_df(spark, "payload string", zip(cases)))
    rows = parsed_df.select("payload", "is_valid", "stars", "text", "date").collect()
    assert {row[0]: row[1:] for row in rows} == cases


def test_incremental_table_upserts_are_atomic_and_idempotent(spark, tmp_path):
    def create_batch(*pairs):
        return create_df(spark, "key string, value int", pairs)

    table = IncrementalTable(spark, tmp_path, ["key"])
    with pytest.raises(FileNotFoundError):
        table.read()
    table.commit(create_batch(("a", 1), ("b", 1), (None, 1)))
    with pytest.raises(PySparkException):
        table.commit(
            spark.range(2).select(
                F.lit("a").alias("key"), F.raise_error("stop").cast("int")
            )
        )
    assert dict(table.read().collect()) == {"a": 1, "b": 1, None: 1}

    table.commit(create_batch(("a", 2), (None, 2)))
    table.commit(create_batch(("a", 3), ("c", 3)), load=2)
    assert table.commit(create_batch(("a", 99)), load=2).count() == 2
    expected = {"a": 3, "b": 1, "c": 3, None: 2}
    assert dict(table.read().collect()) == expected and table.read().count() == 4
    assert table.read(matching=create_batch(("a", 0)).select("key")).collect() == [
        ("a", 3)
    ]

    table.compact()
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1
    table.commit(create_batch(("b", 3)))
    IncrementalTable(spark, tmp_path, ["key"], max_loads=2).commit(
        create_batch(("b", 4))
    )
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1
    assert (
        dict(table.read().collect()) == expected | {"b": 4}
        and table.read().count() == 4
    )


def test_compaction_deletes_only_superseded_loads_from_same_instance(spark, tmp_path):
    IncrementalTable(spark, tmp_path, ["id"]).commit(spark.range(1))
    table = IncrementalTable(spark, tmp_path, ["id"], max_loads=1)
    for load_id in (1, 2):
        table.commit(spark.range(load_id, load_id + 1))
    remaining_folders = [
        Path(folder).name.lstrip("0") for folder in table.replaced_folders()
    ]
    assert (
        remaining_folders == ["-changes", "1-snapshot", "2-changes"]
        and table.read().count() == 3
    )


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1, numPartitions=1), "numbers").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_scratch_scope_deletes_only_tables_created_in_scope(spark):
    def write_scratch_file() -> Path:
        (file,) = materialize(spark.range(1, numPartitions=1), "numbers").inputFiles()
        return Path(file.removeprefix("file://"))

    unscoped_file = write_scratch_file()
    with scratch_scope(spark):
        scoped_files = [
            write_scratch_file(),
            *run_concurrently(spark, [write_scratch_file]),
        ]
        assert all(file.exists() for file in scoped_files)
    assert not any(file.exists() for file in scoped_files)
    assert (
        unscoped_file.exists()
        and write_scratch_file().parents[1] == unscoped_file.parents[1]
    )


def test_checkpoint_dir_is_required_outside_local_mode():
    def create_stub_session(master: str) -> SimpleNamespace:
        return SimpleNamespace(
            conf={}, sparkContext=SimpleNamespace(master=master, getCheckpointDir=str)
        )

    assert get_shared_folder(create_stub_session("local[2]")).startswith("file:")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(create_stub_session("yarn"))
