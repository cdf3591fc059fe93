"""Test batch job outputs, reported metrics and resuming a run."""

import csv
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from curbsignal import cli
from curbsignal.jobs import cleaning, loads, run_all, spatial, text_mining
from curbsignal.plans.matching import match_requests
from curbsignal.queries import (
    businesses_sql,
    complaints_sql,
    hotspots_sql,
    loads_sql,
    matching_sql,
    requests_sql,
    reviews_sql,
)
from curbsignal.queries.city_data import CityData
from curbsignal.sources.folders import OutputFolder
from curbsignal.sources.schemas import (
    BUSINESSES,
    REQUEST_EXPORTS,
    REVIEW_FEED,
    SERVICE_REQUESTS,
)
from tests.support import assert_same_rows, records, run_duckdb_sql, settings


@pytest.fixture
def data(spark, odd_city):
    return CityData(spark, odd_city)


@pytest.fixture
def outputs(spark, tmp_path):
    return OutputFolder(spark, tmp_path)


def read_csv_rows(directory: str) -> list[dict]:
    rows = []
    for path in sorted(Path(directory).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def figures(outputs: OutputFolder, name: str) -> dict:
    return json.loads(Path(outputs.root.path, "figures", f"{name}.json").read_text())


def test_clean_requests_runs_with_only_a_single_csv_input(spark, tmp_path):
    (tmp_path / "service_requests.csv").write_text(
        "Subject,Status Notes,Service Name,Requested Datetime,Closed Datetime,Address,Zipcode,Lat,Lon\n"
        "The leak,,Water,2025-01-01,,1 Main St,19104,40,-75\n"
        "Again,,WATER,2025-01-01,,1 Main St,19104,40,-75\n"
        "A fire,,Alarm,2025-01-02,,2 Main St,19104,,\n"
        "Total rows: 3\n"
    )
    run_all.run_jobs(spark, tmp_path, tmp_path / "out", ["clean_requests"])
    outputs = OutputFolder(spark, tmp_path / "out" / "clean_requests")
    clean_df = outputs.read_table("clean_requests").select(
        "line_no", "latitude", "severity", "top_keywords"
    )
    assert sorted(clean_df.collect()) == [
        (1, 40, "medium", "leak, leak open, open"),
        (3, 40, "high", "fire, fire open, open"),
    ]
    assert outputs.read_table("malformed_records").collect() == [(4, "Total rows: 3")]
    assert figures(outputs, "malformed_records") == {"records": 1}


def test_mine_complaints_exports_terms_by_descending_score_and_counts_reviews(
    data, outputs
):
    text_mining.mine_complaints(data.clean_reviews(), data.stop_words(), outputs)
    expected = run_duckdb_sql(complaints_sql.MINE_COMPLAINTS, data.root.path)
    for kind, score_col in {"keyword": "importance", "phrase": "count"}.items():
        exported = {
            row[kind]: float(row[score_col])
            for row in read_csv_rows(outputs.csv_path(f"complaint_{kind}s"))
        }
        expected_scores = {
            row["term"]: row["score"] for row in expected if row["kind"] == kind
        }
        assert exported == pytest.approx(expected_scores)
        assert list(exported.values()) == sorted(exported.values(), reverse=True) != []
    ratings = [
        row["stars"]
        for row in run_duckdb_sql(reviews_sql.CLEAN_REVIEWS, data.root.path)
    ]
    expected_counts = {
        "reviews_loaded": len(ratings),
        "complaints_kept": sum(rating <= 2 for rating in ratings),
    }
    assert figures(outputs, "complaints") == expected_counts


@pytest.mark.parametrize(
    ("load", "source", "tables"),
    [
        (
            loads.load_request_exports,
            REQUEST_EXPORTS,
            ("exported_requests", "invalid_export_records"),
        ),
        (loads.load_review_feed, REVIEW_FEED, ("feed_reviews", "invalid_feed_lines")),
    ],
)
def test_load_writes_parsed_valid_rows_and_raw_invalid_rows(
    data, outputs, load, source, tables
):
    parsed_df = load(data.read(source), outputs)
    valid_df, invalid_df = map(outputs.read_table, tables)
    assert_same_rows(
        records(valid_df),
        records(parsed_df.filter("is_valid").select(*valid_df.columns)),
    )
    expected_invalid_df = (
        data.read(source)
        .join(valid_df, "line_no", "left_anti")
        .select(*invalid_df.columns)
    )
    assert_same_rows(records(invalid_df), records(expected_invalid_df))
    assert set(invalid_df.columns) == set(source.types) and invalid_df.count() > 0


def test_requests_are_exported_newest_first_even_without_optional_columns(
    spark, data, outputs
):
    raw_df = data.read(SERVICE_REQUESTS).drop(
        "agency_responsible", "media_url", "updated_datetime"
    )
    raw_df = raw_df.withColumnRenamed("service_name", " Service Name")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        clean_df = cleaning.clean_requests(raw_df, [], outputs)
        cleaning.export_newest_first(clean_df, outputs)
    assert not {"agency_responsible", "media_url"} & set(clean_df.columns)

    expected = run_duckdb_sql(
        f"FROM ({requests_sql.REQUESTS_NEWEST_FIRST}) ORDER BY sort_position",
        data.root.path,
    )
    for name in ("clean_requests", "requests_newest_first"):
        assert len(list(Path(outputs.csv_path(name)).glob("*.csv"))) > 1
        exported = read_csv_rows(outputs.csv_path(name))
        assert [int(row["line_no"]) for row in exported] == [
            row["line_no"] for row in expected
        ]


def test_business_jobs_preserve_nested_columns_and_report_counts(data, outputs):
    raw_df = data.read(BUSINESSES)
    clean_df = cleaning.clean_businesses(raw_df, outputs)
    cleaning.normalize_businesses(clean_df, outputs)
    exported = read_csv_rows(outputs.csv_path("normalized_businesses"))
    assert any(json.loads(row["attributes"]) for row in exported if row["attributes"])

    eligible_sql = f"FROM businesses WHERE {businesses_sql.HAS_VALID_COORDINATES} AND {businesses_sql.IN_CITY}"
    eligible_count = len(
        run_duckdb_sql(f"{eligible_sql} AND business_id IS NOT NULL", data.root.path)
    )
    assert (
        figures(outputs, "clean_businesses")["duplicates_removed"]
        == eligible_count - len(exported)
        > 0
    )
    assert sum(figures(outputs, "normalized_businesses")["primary"].values()) == len(
        exported
    )


def test_hotspot_report_accepts_csv_matches_without_distance_column(data, outputs):
    spatial.match_requests(
        data.unique_requests(), data.normalized_businesses(), outputs
    )
    (match_rate,) = run_duckdb_sql(matching_sql.MATCH_RATE, data.root.path)
    assert figures(outputs, "matches") == pytest.approx(
        {"radius_miles": 0.5, **match_rate}
    )

    csv_df = outputs.read_csv("matches").drop("distance_miles")
    malformed_df = csv_df.limit(5).withColumn("latitude", F.lit("north"))
    summary_df = spatial.hotspot_report(csv_df.unionByName(malformed_df), outputs)
    (expected,) = run_duckdb_sql(hotspots_sql.HOTSPOT_REPORT, data.root.path)
    assert_same_rows(records(summary_df), [expected | {"closest_category": None}])
    assert not Path(outputs.csv_path("closest_categories")).exists()
    assert_same_rows(
        records(outputs.read_table("complaints_per_business")),
        run_duckdb_sql(hotspots_sql.COMPLAINTS_PER_BUSINESS, data.root.path),
    )


def test_export_upsert_is_order_independent_and_idempotent(spark, data, tmp_path):
    exports_df = data.read(REQUEST_EXPORTS)
    for days in ([3, 1], [2], [0, 1]):
        table = loads.RequestTable(spark, tmp_path, max_loads=2)
        table.start(data.read(SERVICE_REQUESTS))
        table.merge(
            exports_df.filter(
                F.col("file_name").isin([f"day{day}.csv" for day in days])
            )
        )
    expected = run_duckdb_sql(loads_sql.UPSERT_REQUEST_EXPORTS, data.root.path)
    assert_same_rows(records(table.read().select(*expected[0])), expected)

    parsed_rows = run_duckdb_sql(loads_sql.READ_REQUEST_EXPORTS, data.root.path)
    assert table.set_aside.read().count() == sum(
        row["service_request_id"] is None for row in parsed_rows
    )


def test_overlapping_loads_do_not_insert_duplicate_matches(spark, data, tmp_path):
    requests_df, index = data.sides_to_match("service_request_id", "service_name")
    table = loads.MatchTable(spark, tmp_path)
    table.start(match_requests(requests_df, index))
    exports_df = data.read(REQUEST_EXPORTS)
    for batch_df in (exports_df.orderBy("line_no").limit(100), exports_df, exports_df):
        table.merge(batch_df, data.read(SERVICE_REQUESTS), index)
    assert_same_rows(
        records(table.read()),
        run_duckdb_sql(loads_sql.MERGE_EXPORT_MATCHES, data.root.path),
    )


def test_cli_commands(spark, tiny_city, tmp_path, capsys):
    def run_cli(*args) -> tuple[int, str]:
        return cli.main(list(map(str, args))), "".join(capsys.readouterr())

    run_args = (
        "run",
        "--input",
        tiny_city,
        "--output",
        tmp_path / "run",
        "--jobs",
        "clean_checkins",
    )
    assert run_cli(*run_args) == (0, "Ran clean_checkins.\n")
    assert run_cli(*run_args) == (0, "Everything is up to date.\n")

    exit_code, message = run_cli(
        "run", "--input", tmp_path, "--output", tmp_path / "never"
    )
    assert (
        exit_code == 1
        and "service_requests.csv" in message
        and not (tmp_path / "never").exists()
    )

    request_count = len(run_duckdb_sql(loads_sql.UPSERT_REQUEST_EXPORTS, tiny_city))
    merge_args = (
        "merge",
        "requests",
        "--input",
        tiny_city,
        "--output",
        tmp_path / "current",
    )
    assert run_cli(*merge_args) == (0, f"The table holds {request_count:,} requests.\n")

    name = "business_category_counts"
    run_cli(
        "query", name, "--input", tiny_city, "--output", tmp_path, "--format", "csv"
    )
    assert len(read_csv_rows(tmp_path / name)) == len(
        run_duckdb_sql(businesses_sql.BUSINESS_CATEGORY_COUNTS, tiny_city)
    )
    assert "top_hotspots: The ten busiest grid cells." in run_cli("list")[1]
