"""Test the cleaning rules on small synthetic datasets with hand-calculated expected results."""

from datetime import datetime

from pyspark.sql import functions as F

from curbsignal.jobs.loads import RequestTable
from curbsignal.operators.funnel import FilterFunnel
from curbsignal.plans import activity, requests
from curbsignal.sources.schemas import REQUEST_EXPORTS, SERVICE_REQUESTS
from tests.support import create_df


def numbered(spark, schema: str, rows):
    return create_df(
        spark,
        f"line_no long, {schema}",
        [(line_no, *row) for line_no, row in enumerate(rows)],
    )


def collect_ordered(df, *columns: str) -> list:
    return df.orderBy("line_no").select(*columns).collect()


def test_locations_are_imputed_by_zip_code_then_agency(spark):
    complete_rows = [
        ("A", "roads", 1.0, 10.0),
        ("A", "roads", 2.0, 30.0),
        ("B", "roads", 9.0, 90.0),
    ]
    cases = {
        ("A", "roads", 7.0, None): ("A", 1.5, 20.0),
        ("C", "roads", None, None): ("C", 2.0, 30.0),
        (None, "roads", None, None): ("A", 2.0, 30.0),
        ("C", "parks", 5.0, None): ("C", 5.0, None),
        (None, "parks", None, None): (None, None, None),
    }
    schema = (
        "zip_code string, agency_responsible string, latitude double, longitude double"
    )
    imputed_df = requests.impute_locations(
        numbered(spark, schema, [*complete_rows, *cases])
    )
    expected = [(row[0], *row[2:], False) for row in complete_rows] + [
        (*row, True) for row in cases.values()
    ]
    assert (
        collect_ordered(
            imputed_df, "zip_code", "latitude", "longitude", "latlon_imputed"
        )
        == expected
    )


def test_full_text_concatenates_subject_and_informative_notes_or_falls_back_to_service_name(
    spark,
):
    cases = {
        (" Gas LEAK ", " Fire Crew Sent ", "gas"): ("Gas LEAK fire crew sent", "high"),
        ("Broken lamp", " Work Completed", "light"): ("Broken lamp", "low"),
        ("", "closed", "noise complaint"): ("noise complaint", "medium"),
        ("\t", "Open", None): ("open", "unknown"),
    }
    df = numbered(
        spark, "subject string, status_notes string, service_name string", cases
    )
    assert collect_ordered(
        requests.with_text_and_severity(df), "full_text", "severity"
    ) == list(cases.values())


def test_keywords_are_frequent_terms_in_alphabetical_order(spark):
    texts = ["Trash in the alley", "trash alley", "trash", "zebra"]
    df = numbered(
        spark,
        "full_text string, service_name string",
        [(text, "other") for text in texts],
    )
    tagged_df = requests.tag_keywords(
        df, ["in", "the"], vocabulary_size=3, per_request=2
    )
    assert [row[0] for row in collect_ordered(tagged_df, "top_keywords")] == [
        *["alley, trash"] * 2,
        "trash",
        "other",
    ]


def test_funnel_counts_apply_filters_cumulatively(spark):
    df = numbered(
        spark,
        "id int, valid boolean",
        [(1, False), (1, True), (1, True), (2, True), (3, None)],
    )
    funnel = (
        FilterFunnel.start("loaded", df)
        .keep("valid", F.col("valid"))
        .keep_first("distinct", ["id"])
    )
    counts_df = funnel.keep_known(
        "known", create_df(spark, "id int", [(1,), (3,)])
    ).counts()
    assert counts_df.collect() == [
        (1, "loaded", 5, 0),
        (2, "valid", 3, 2),
        (3, "distinct", 2, 1),
        (4, "known", 1, 1),
    ]


def test_merge_upserts_exports_and_ignores_stale_versions(spark, tmp_path):
    defaults = {"subject": "old", "updated_datetime": "2025-06-01"}
    existing_rows = [
        {"line_no": request_id, "service_request_id": request_id, **defaults}
        for request_id in (1, 2, 3)
    ]
    csv_lines = [
        "1,newer,2025-07-01",
        "1,late,2025-06-15",
        "2,stale,2025-05-01",
        "3,tie,2025-06-01",
        "4,new,",
    ]
    header = "service_request_id,subject,updated_datetime"
    table = RequestTable(spark, tmp_path)
    table.start(create_df(spark, SERVICE_REQUESTS.ddl, existing_rows))
    export_rows = [
        (line_no, "day.csv", header, line) for line_no, line in enumerate(csv_lines)
    ]
    table.merge(create_df(spark, REQUEST_EXPORTS.ddl, export_rows))
    assert sorted(
        table.read().select("service_request_id", "subject", "outcome").collect()
    ) == [
        (1, "newer", "updated"),
        (2, "old", "kept"),
        (3, "tie", "updated"),
        (4, "new", "inserted"),
    ]


def test_backlog_carries_over_between_months_and_durations_ignore_daylight_saving(
    spark,
):
    january = datetime(2025, 1, 31)
    march = datetime(2025, 3, 8)
    rows = [
        ("roads", january, datetime(2025, 3, 2)),
        ("roads", march, datetime(2025, 3, 18)),
        ("roads", march, january),
        (None, january, None),
        (None, None, march),
    ]
    schema = "agency_responsible string, created_date timestamp_ntz, closed_date timestamp_ntz"
    df = create_df(spark, schema, rows)
    assert activity.compute_agency_backlog(df).orderBy(
        "agency_responsible", "month"
    ).collect() == [
        (None, "2025-01", 1, 0, 1, None, None),
        (None, "2025-03", 0, 0, 1, None, None),
        ("roads", "2025-01", 1, 0, 1, None, None),
        ("roads", "2025-03", 1, 2, 0, 20, 28),
    ]


def test_checkins_are_deduplicated_and_counted_by_hour_of_week(spark):
    checkins = [
        ("a", "2025-03-09 02:30:00, 2025-03-09 02:30:00,,2025-02-30 00:00:00"),
        ("a", "2025-03-09 02:45:00,\t2025-03-10 00:00:00"),
        ("b", "2025-03-09 02:30:00"),
        ("elsewhere", "2025-03-09 02:30:00"),
    ]
    businesses_df = create_df(
        spark,
        "business_id string, primary_category string",
        [("a", "Retail"), ("b", "Retail")],
    )
    hourly_rows = activity.compute_checkin_activity(
        create_df(spark, "business_id string, date string", checkins), businesses_df
    ).collect()
    nonzero_rows = [row for row in sorted(hourly_rows) if row.visit_count]
    assert len(hourly_rows) == 168 and nonzero_rows == [
        ("Retail", 1, 0, 1, 1, 0.25),
        ("Retail", 7, 2, 3, 2, 0.75),
    ]
