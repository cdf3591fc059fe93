"""Streaming jobs for service requests. Outputs match the batch results regardless of micro-batch boundaries."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbsignal.filesystem import Location
from curbsignal.functions.geo import COORDINATES
from curbsignal.operators.classifiers import TextClassifier
from curbsignal.operators.cube_index import CubeIndex
from curbsignal.plans.classification import predict_services
from curbsignal.plans.hotspots import (
    DENSITY_CELL_KEY,
    cell_business_counts,
    aggregate_cell_totals,
    density_cell_columns,
)
from curbsignal.plans.matching import (
    NEAREST_ID,
    join_nearest_business,
    located_requests,
    match_requests,
)
from curbsignal.plans.requests import (
    CASE_KEY,
    REPORT_KEY,
    with_text_and_severity,
    standardize_requests,
)
from curbsignal.sources.request_exports import (
    filter_invalid_records,
    parse_exports,
    filter_valid_requests,
)
from curbsignal.sources.saved_models import (
    has_saved_classifier,
    load_classifier,
    save_classifier,
)
from curbsignal.streaming.folders import StreamingJobStore
from curbsignal.streaming.operators import deduplicate_stream

CLEAN_REQUESTS = "clean_requests"
MATCHED_REQUESTS = "matched_requests"
CELLS = "cells"
PREDICTIONS = "predicted_requests"
INVALID_RECORDS = "invalid_export_records"


def deduplicate_request_stream(
    raw: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Standardize requests, then deduplicate by case key and then by report key, keeping the first row.

    ``columns`` lists the columns to keep in addition to the keys; by default all columns are kept.
    """
    requests_df = standardize_requests(raw)
    case_key = [name for name in CASE_KEY if name in requests_df.columns]
    if columns is not None:
        requests_df = requests_df.select("line_no", *case_key, *REPORT_KEY, *columns)
    return deduplicate_stream(
        deduplicate_stream(requests_df, case_key) if case_key else requests_df,
        REPORT_KEY,
    )


def clean_requests(raw: DataFrame, folder: StreamingJobStore) -> list[StreamingQuery]:
    """Append deduplicated requests with their severity to ``clean_requests``. Missing values are not imputed."""
    return [
        folder.append(
            CLEAN_REQUESTS, with_text_and_severity(deduplicate_request_stream(raw))
        )
    ]


def match_arrivals(
    raw: DataFrame, index: CubeIndex, folder: StreamingJobStore
) -> list[StreamingQuery]:
    """Append each request with a location to ``matched_requests``, along with its matched business, if any."""
    table, index = folder.incremental_table(MATCHED_REQUESTS), index.for_many_searches()

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.commit(join_nearest_business(batch_df, index), batch_id)

    return [
        folder.for_each_batch(
            MATCHED_REQUESTS, _build_located_request_stream(raw), match_batch
        )
    ]


def track_cell_density(
    raw: DataFrame, index: CubeIndex, folder: StreamingJobStore
) -> list[StreamingQuery]:
    """Upsert counts of complaints and distinct matched businesses per density cell into ``cells``.

    Distinct counts are not additive, so running counts are stored per cell and business. This state grows
    with the area covered rather than with request volume, and each batch rewrites only the affected cells.
    """
    cell_business_key, index = [
        *DENSITY_CELL_KEY,
        NEAREST_ID,
    ], index.for_many_searches()
    counts_table = folder.incremental_table("cell_business_counts", cell_business_key)
    cells_table = folder.incremental_table(CELLS, DENSITY_CELL_KEY)

    def update_cells(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = cell_business_counts(match_requests(batch_df, index))
        if counts_table.exists():
            counts_df = counts_df.unionByName(
                counts_table.read(
                    matching=batch_df.select(*density_cell_columns()).distinct()
                )
            )
        updated_counts_df = counts_df.groupBy(*cell_business_key).agg(
            F.sum("complaint_count").alias("complaint_count")
        )
        cells_table.commit(
            aggregate_cell_totals(counts_table.commit(updated_counts_df, batch_id)),
            batch_id,
        )

    return [
        folder.for_each_batch(CELLS, _build_located_request_stream(raw), update_cells)
    ]


def classify_exports(
    exports: DataFrame, train: Callable[[], TextClassifier], folder: StreamingJobStore
) -> list[StreamingQuery]:
    """Append a predicted service for each valid export record to ``predicted_requests``.

    ``train`` is called on the first run only. The model is saved, and every run scores with the
    saved model. Invalid records are written to ``invalid_export_records``.
    """
    model_path = Location(folder.spark, folder.path) / "model"
    if not has_saved_classifier(model_path):
        save_classifier(train(), model_path)
    parsed_df = parse_exports(exports)
    requests_df = with_text_and_severity(
        standardize_requests(filter_valid_requests(parsed_df))
    )
    predictions_df = predict_services(requests_df, load_classifier(model_path))
    return [
        folder.append(INVALID_RECORDS, filter_invalid_records(parsed_df)),
        folder.append(PREDICTIONS, predictions_df),
    ]


def _build_located_request_stream(raw: DataFrame) -> DataFrame:
    return located_requests(deduplicate_request_stream(raw, COORDINATES))
