"""Time-based activity metrics: monthly agency workload and business check-ins by hour of the week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbsignal.functions.parsing import parse_local_timestamp
from curbsignal.operators.joins import join_with_lookup, overall
from curbsignal.operators.quantiles import compute_exact_quantiles
from curbsignal.plans.businesses import explode_distinct_visits, with_primary_category
from curbsignal.plans.requests import AGENCY
from curbsignal.scratch import materialize

RESOLUTION_TIME_QUANTILES = {"median_days": 0.5, "p90_days": 0.9}

_SECONDS_PER_DAY = 86_400


def compute_agency_backlog(requests: DataFrame) -> DataFrame:
    """Compute opened and closed counts, backlog and resolution time quantiles per agency and month.

    Every agency has a row for each month in which any request was created or closed. Requests with no
    creation time, or closed before they were created, are excluded.
    """
    created = F.col("created_date")
    closed = F.col("closed_date")
    group_keys = [AGENCY, "month"]
    days = (closed - created).cast("decimal(20, 6)").cast("double") / _SECONDS_PER_DAY
    cases = requests.filter(created <= F.coalesce(closed, created)).select(
        AGENCY,
        _year_month(created).alias("opened_in"),
        _year_month(closed).alias("month"),
        days.alias("days"),
    )
    cases = materialize(cases, "case-spans")

    events = cases.select(
        AGENCY, F.posexplode(F.array("opened_in", "month")).alias("closes", "month")
    )
    counts = (
        events.dropna(subset="month")
        .groupBy(*group_keys)
        .agg(
            F.count_if(F.col("closes") == 0).alias("opened_count"),
            F.sum("closes").alias("closed_count"),
        )
    )
    counts = materialize(counts, "monthly-counts")
    agencies = (
        counts.select(AGENCY)
        .distinct()
        .withColumn("months", overall(counts, F.collect_set("month")))
    )
    agency_months = agencies.select(AGENCY, F.explode("months").alias("month"))
    net_change = F.col("opened_count") - F.col("closed_count")
    result = join_with_lookup(
        agency_months, counts, group_keys, nulls_match=True
    ).fillna(0)
    result = result.withColumn(
        "backlog", F.sum(net_change).over(Window.partitionBy(AGENCY).orderBy("month"))
    )
    for name, quantile in RESOLUTION_TIME_QUANTILES.items():
        durations = compute_exact_quantiles(
            cases, group_keys, ["days"], quantile
        ).withColumnRenamed("days", name)
        result = join_with_lookup(result, durations, group_keys, nulls_match=True)
    return result


def compute_checkin_activity(checkins: DataFrame, businesses: DataFrame) -> DataFrame:
    """Count visits and businesses visited in all 168 hours of the week, for each category with visits.

    A visit is a distinct (business, timestamp) pair. Weekday 1 is Monday. Unparseable timestamps are dropped.
    """
    visits = (
        explode_distinct_visits(checkins)
        .select("business_id", parse_local_timestamp("visit").alias("at"))
        .dropna()
    )
    per_business = visits.groupBy(
        "business_id", (F.weekday("at") * 24 + F.hour("at")).alias("slot")
    ).count()
    hourly_counts = (
        with_primary_category(per_business, businesses)
        .groupBy("primary_category", "slot")
        .agg(
            F.struct(
                F.sum("count").alias("visits"), F.count("*").alias("businesses")
            ).alias("counts")
        )
    )
    per_category = hourly_counts.groupBy("primary_category").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "counts"))).alias("week"),
        F.sum("counts.visits").alias("total"),
    )
    hour_of_week = F.col("slot")
    counts = F.try_element_at("week", F.col("slot"))
    return per_category.withColumn(
        "slot", F.explode(F.sequence(F.lit(0), F.lit(7 * 24 - 1)))
    ).select(
        "primary_category",
        (F.floor(hour_of_week / 24) + 1).cast("int").alias("weekday"),
        (hour_of_week % 24).alias("hour"),
        F.zeroifnull(counts.visits).alias("visit_count"),
        F.zeroifnull(counts.businesses).alias("businesses"),
        (F.zeroifnull(counts.visits) / F.col("total")).alias("share"),
    )


def _year_month(timestamp: Column) -> Column:
    return F.left(timestamp.cast("string"), F.lit(len("yyyy-MM")))
