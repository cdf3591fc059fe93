"""Test that streaming output matches batch output across restarts, retries and uneven batch sizes."""

import json
import os
import re
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from curbsignal import cli
from curbsignal.operators import cube_index
from curbsignal.plans.hotspots import DENSITY_CELL_KEY
from curbsignal.plans.requests import dedup_requests, standardize_requests
from curbsignal.queries import loads_sql, streams, streams_sql
from curbsignal.queries.city_data import CityData
from curbsignal.sources.files import write_csv, write_json_lines
from curbsignal.sources.incremental import IncrementalTable
from curbsignal.sources.schemas import (
    CHECKINS,
    REQUEST_EXPORTS,
    REVIEW_FEED,
    REVIEW_LINES,
    REVIEWS,
    SERVICE_REQUESTS,
)
from curbsignal.streaming import requests, reviews
from curbsignal.streaming.folders import StreamingJobStore, await_all, read_stream
from curbsignal.streaming.intake import MALFORMED_RECORDS, FileIngestor
from curbsignal.streaming.operators import keep_known
from curbsignal.streaming.replay import replay_table
from tests.support import assert_same_rows, records, run_duckdb_sql


@pytest.fixture
def data(spark, odd_city):
    return CityData(spark, odd_city)


@pytest.fixture
def folder(spark, tmp_path):
    return StreamingJobStore(spark, str(tmp_path), state_partitions=2)


def stream_in_parts(data: CityData, source, store: StreamingJobStore):
    """Write a table to the input directory in two multi-file parts, yielding a new stream after each."""
    source_df = data.read(source)
    input_dir = f"{store.path}/inbox"
    split_line_no = int(source_df.approxQuantile("line_no", [0.3], 0)[0])
    for lower, upper in pairwise([0, split_line_no, 2**62]):
        part_df = source_df.filter(F.col("line_no").between(lower + 1, upper))
        part_df.repartition(3).write.parquet(input_dir, mode="append")
        yield read_stream(data.spark, source, input_dir)


def assert_matches_sql(df, sql: str, data: CityData) -> None:
    expected = run_duckdb_sql(sql, data.root.path)
    assert_same_rows(records(df.select(*expected[0])), expected)


def test_dedup_state_for_both_key_types_survives_restart(spark, data, folder):
    for stream in stream_in_parts(data, SERVICE_REQUESTS, folder):
        await_all(requests.clean_requests(stream, folder))
    assert_matches_sql(
        folder.appended_table(requests.CLEAN_REQUESTS),
        streams_sql.STREAM_CLEAN_REQUESTS,
        data,
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_batch_retry_after_partial_commit_is_idempotent(data, folder, monkeypatch):
    original_commit = IncrementalTable.commit
    index = data.business_index()

    def fail_on_cells_commit(table, rows, load=None):
        if table.key == list(DENSITY_CELL_KEY):
            raise InterruptedError
        return original_commit(table, rows, load)

    for batch_id, stream in enumerate(stream_in_parts(data, SERVICE_REQUESTS, folder)):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(IncrementalTable, "commit", fail_on_cells_commit)
            await_all(requests.track_cell_density(stream, index, folder))
        assert (
            len(
                list(
                    Path(folder.path).glob("tables/cell_business_counts/_committed/0*")
                )
            )
            == batch_id + 1
        )
        await_all(requests.track_cell_density(stream, index, folder))
    cells_df = folder.incremental_table(requests.CELLS, DENSITY_CELL_KEY).read()
    assert_matches_sql(cells_df, streams_sql.STREAM_CELL_DENSITY, data)


def test_matching_resumes_and_builds_each_index_level_once(
    spark, data, folder, monkeypatch
):
    original_materialize = cube_index.materialize
    calls = []
    index = data.business_index()
    monkeypatch.setattr(
        cube_index,
        "materialize",
        lambda *args: calls.append(1) or original_materialize(*args),
    )
    for stream in stream_in_parts(data, SERVICE_REQUESTS, folder):
        await_all(requests.match_arrivals(stream, index, folder))
    matched_df = folder.incremental_table(requests.MATCHED_REQUESTS).read()
    assert_matches_sql(matched_df, streams_sql.STREAM_MATCH_REQUESTS, data)

    calls_per_run = len(calls) // 2
    replay_stream, replay_store = replay_table(
        data.read(SERVICE_REQUESTS), SERVICE_REQUESTS, f"{folder.path}/replay"
    )
    await_all(requests.match_arrivals(replay_stream, index, replay_store))
    assert len(calls) == 3 * calls_per_run > 0


def test_reviews_and_topic_counts_resume_without_passing_text_to_python_udfs(
    data, folder
):
    businesses_df = data.clean_businesses()
    for stream in stream_in_parts(data, REVIEWS, folder):
        (ingest_query,) = reviews.ingest_reviews(stream, businesses_df, folder)
        await_all(
            [
                ingest_query,
                *reviews.count_complaint_topics(stream, businesses_df, folder),
            ]
        )
    assert_matches_sql(
        folder.appended_table(reviews.CLEAN_REVIEWS),
        streams_sql.STREAM_INGEST_REVIEWS,
        data,
    )
    topics_df = folder.incremental_table(
        reviews.MONTHLY_TOPICS, reviews.MONTHLY_TOPICS_KEY
    ).read()
    assert_matches_sql(topics_df, streams_sql.STREAM_COMPLAINT_TOPICS, data)

    python_nodes = re.findall(
        ".*(?:Python|Arrow).*", ingest_query._jsq.explainInternal(False)
    )
    assert python_nodes and all(
        "ArrowEvalPython" in node and "text" not in node for node in python_nodes
    )


def test_malformed_lines_are_quarantined_once(data, folder):
    for stream in stream_in_parts(data, REVIEW_FEED, folder):
        await_all(
            reviews.score_feed(stream, data.clean_businesses(), data.lexicon(), folder)
        )
    assert_matches_sql(
        folder.appended_table(reviews.SCORED_REVIEWS),
        streams_sql.STREAM_FEED_SENTIMENT,
        data,
    )
    malformed_sql = (
        f"SELECT line_no FROM ({loads_sql.READ_REVIEW_FEED}) WHERE NOT is_valid"
    )
    assert_matches_sql(
        folder.appended_table(reviews.INVALID_LINES), malformed_sql, data
    )


def test_classifier_is_trained_only_on_first_run(data, folder):
    trainers = [data.service_classifier]
    for stream in stream_in_parts(data, REQUEST_EXPORTS, folder):
        await_all(requests.classify_exports(stream, lambda: trainers.pop()(), folder))
    predictions_df = folder.appended_table(requests.PREDICTIONS)
    assert_matches_sql(predictions_df, loads_sql.EXPORT_TEXTS, data)
    label_counts_df = predictions_df.groupBy("full_text").agg(
        F.count_distinct("predicted_service_name")
    )
    assert {count for _, count in label_counts_df.collect()} == {1}


def test_streaming_prediction_accuracy_exceeds_50_percent(spark, tiny_city):
    rows = streams.stream_classify_requests(spark, tiny_city).collect()
    assert (
        sum(row.service_name == row.predicted_service_name for row in rows)
        > len(rows) / 2
    )


def test_replay_batches_are_ordered_and_large_key_sets_are_salted(data, tmp_path):
    checkins_df = data.read(CHECKINS)
    stream, store = replay_table(checkins_df, CHECKINS, str(tmp_path), min_batches=4)
    keys_df = data.clean_businesses().select("business_id")
    batches = []

    def record_batch(batch_df, _):
        batches.append(sorted(row.line_no for row in batch_df.collect()))

    await_all(
        [
            store.for_each_batch(
                "known", keep_known(stream, keys_df, max_broadcast_keys=0), record_batch
            )
        ]
    )
    expected = checkins_df.join(keys_df, "business_id", "left_semi").collect()
    assert len(batches) == 4 and sum(batches, []) == sorted(
        row.line_no for row in expected
    )


def test_replay_scan_count_is_independent_of_batch_count(spark, tmp_path):
    def count_scans(num_batches: int) -> int:
        scan_count = spark.sparkContext.accumulator(0)
        df = spark.range(200, numPartitions=1).toDF("line_no")
        df = df.mapInArrow(lambda batches: scan_count.add(1) or batches, "line_no long")
        df = df.withColumns({"business_id": F.lit("b"), "date": F.lit("d")})
        replay_table(df, CHECKINS, f"{tmp_path}/{num_batches}", min_batches=num_batches)
        return scan_count.value

    assert count_scans(2) == count_scans(20) == 3


def test_direct_stream_rejects_missing_line_numbers_and_required_columns(
    spark, data, folder
):
    data.read(REVIEWS).drop("line_no").write.parquet(
        missing_line_no_dir := f"{folder.path}/unnumbered"
    )
    with pytest.raises(ValueError, match="no line_no"):
        read_stream(spark, REVIEWS, missing_line_no_dir)
    data.read(REVIEWS).drop("text").write.json(
        missing_text_dir := f"{folder.path}/textless"
    )
    with pytest.raises(ValueError, match="lacks required columns: text"):
        read_stream(spark, REVIEWS, missing_text_dir, "json")

    write_json_lines(data.read(REVIEWS).limit(1), input_dir := f"{folder.path}/inbox")
    Path(input_dir, "later.json").write_text('{"review_id": "unnumbered"}')
    stream = read_stream(spark, REVIEWS, input_dir, "json")
    with pytest.raises(StreamingQueryException, match="has no line_no"):
        await_all(reviews.ingest_reviews(stream, data.clean_businesses(), folder))


def respelt(df):
    return df.toDF(*(name.replace("_", " ").title() for name in df.columns))


def test_direct_stream_standardizes_column_names(spark, data, folder):
    write_json_lines(respelt(data.read(REVIEWS)), input_dir := f"{folder.path}/inbox")
    stream = read_stream(spark, REVIEWS, input_dir, "json")
    await_all(reviews.ingest_reviews(stream, data.clean_businesses(), folder))
    assert_matches_sql(
        folder.appended_table(reviews.CLEAN_REVIEWS),
        streams_sql.STREAM_INGEST_REVIEWS,
        data,
    )


def test_raw_file_line_numbers_continue_across_failures_and_restarts(
    data, folder, monkeypatch
):
    reviews_df = data.read(REVIEWS).orderBy("line_no").drop("line_no")
    input_dir = Path(folder.path, "inbox")
    lines = reviews_df.toJSON().collect()
    title_case_lines = respelt(reviews_df).toJSON().collect()
    # The truncated record is synthetic test data.
    files = {
        "z [1].json": title_case_lines[:100],
        "a.json": [*lines[100:], '{"review_id": "cut'],
    }
    ingestor = FileIngestor(REVIEWS, str(input_dir), "json", folder)
    input_dir.mkdir()
    for name, content in files.items():
        (input_dir / name).write_text("\n".join(content))
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr("curbsignal.streaming.intake.hand_over", None)
            await_all([ingestor.start()])
        await_all([ingestor.start()])
        await_all(
            reviews.ingest_reviews(ingestor.rows(), data.clean_businesses(), folder)
        )

    renumbered_sql = "SELECT * REPLACE (row_number() OVER (ORDER BY line_no) AS line_no) FROM main.reviews"
    expected_sql = (
        f"WITH reviews AS ({renumbered_sql}) {streams_sql.STREAM_INGEST_REVIEWS}"
    )
    assert_matches_sql(folder.appended_table(reviews.CLEAN_REVIEWS), expected_sql, data)
    quarantined = folder.incremental_table(MALFORMED_RECORDS).read().collect()
    assert quarantined == [("a.json", len(files["a.json"]), '{"review_id": "cut')]


def test_streaming_dedup_matches_batch_when_id_column_is_missing(data, folder):
    raw_df = data.read(SERVICE_REQUESTS).drop("service_request_id").replace("", None)
    write_csv(respelt(raw_df), input_dir := f"{folder.path}/inbox")
    ingestor = FileIngestor(SERVICE_REQUESTS, input_dir, "csv", folder)
    await_all([ingestor.start()])
    await_all(requests.clean_requests(ingestor.rows(), folder))
    actual = folder.appended_table(requests.CLEAN_REQUESTS).select("line_no").collect()
    assert sorted(actual) == sorted(
        dedup_requests(standardize_requests(raw_df)).select("line_no").collect()
    )


def test_review_lines_preserve_file_name_and_position(data, folder):
    business_id = data.clean_businesses().first().business_id
    review = json.dumps(
        {"Review Id": "r", "Business Id": business_id, "Stars": "1", "Text": " Cold "}
    )
    Path(input_dir := f"{folder.path}/inbox").mkdir()
    for name, text in {
        "history.json": f"\nnot json\n{review}\n",
        "day.json": review,
    }.items():
        Path(input_dir, name).write_text(text)
        path_args = [
            "--input",
            data.root.path,
            "--inbox",
            input_dir,
            "--output",
            folder.path,
        ]
        assert (
            cli.main(["stream", "ingest_review_lines", "--format", "text", *path_args])
            == 0
        )
    valid_rows = (
        folder.appended_table(reviews.CLEAN_REVIEWS)
        .select("file_name", "position", "text")
        .collect()
    )
    assert valid_rows == [("history.json", 3, "cold")]
    invalid_rows = sorted(folder.appended_table(reviews.INVALID_LINES).collect())
    assert invalid_rows == [("history.json", 1, ""), ("history.json", 2, "not json")]


def test_part_files_are_numbered_as_one_file_across_batches_and_restarts(folder):
    input_dir = Path(folder.path, "in box")
    ingestor = FileIngestor(
        REVIEW_LINES, str(input_dir), "text", folder, folders_as_files=True
    )
    initial_files = {
        "old 1+.json/part-0": "a\n\n",
        "old 1+.json/part-1": "b\n",
        "old 1+.json/part-2": "c\n",
    }
    late_files = {"old 1+.json/part-3": "d\n", "day.json": "e\nf\n"}
    for files in (initial_files, late_files):
        for mtime, (name, text) in enumerate(files.items(), start=10**9):
            (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
            (input_dir / name).write_text(text)
            os.utime(input_dir / name, (mtime, mtime))
        await_all([ingestor.start(files_per_batch=2)])

    part_lines = [
        ("old 1+.json", position, line)
        for position, line in enumerate(["a", "", "b", "c", "d"], 1)
    ]
    expected = enumerate([*part_lines, ("day.json", 1, "e"), ("day.json", 2, "f")], 1)
    ingested_df = folder.spark.read.parquet(ingestor.numbered.path)
    rows = ingested_df.select("line_no", "file_name", "position", "payload").collect()
    assert sorted(rows) == [(line_no, *line) for line_no, line in expected]


def test_cli_ingests_json_reviews(data, folder):
    input_dir = f"{folder.path}/inbox"
    write_json_lines(data.read(REVIEWS), input_dir)
    path_args = [
        "--input",
        data.root.path,
        "--inbox",
        input_dir,
        "--output",
        folder.path,
    ]
    assert cli.main(["stream", "ingest_reviews", "--format", "json", *path_args]) == 0
    assert_matches_sql(
        folder.appended_table(reviews.CLEAN_REVIEWS),
        streams_sql.STREAM_INGEST_REVIEWS,
        data,
    )
