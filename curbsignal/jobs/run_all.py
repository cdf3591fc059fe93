"""Resumable runner that executes all batch jobs in dependency order, from raw files to stored outputs."""

from __future__ import annotations

import json
import logging
from collections.abc import Collection, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial, reduce
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbsignal.execution import run_concurrently
from curbsignal.filesystem import Location
from curbsignal.functions.expressions import create_literal_df
from curbsignal.jobs.definitions import JOBS, Job, Run, Settings
from curbsignal.scratch import scratch_scope
from curbsignal.sources.folders import InputFolder, OutputFolder
from curbsignal.sources.schemas import (
    BUSINESSES,
    CHECKINS,
    REVIEWS,
    SERVICE_REQUESTS,
    SourceSchema,
)

log = logging.getLogger(__name__)


class _OutputSpec(NamedTuple):
    """The job that writes a main output, and the CSV or Parquet datasets that the output consists of."""

    job: str
    csv: Sequence[str] = ()
    tables: Sequence[str] = ()


_MAIN_OUTPUTS = {
    "clean_requests": _OutputSpec("clean_requests", csv=["clean_requests"]),
    "clean_businesses": _OutputSpec("clean_businesses", csv=["clean_businesses"]),
    "clean_checkins": _OutputSpec("clean_checkins", csv=["clean_checkins"]),
    "clean_reviews": _OutputSpec("clean_reviews", tables=["clean_reviews"]),
    "score_review_sentiment": _OutputSpec(
        "score_review_sentiment", tables=["scored_reviews"]
    ),
    "mine_complaints": _OutputSpec(
        "mine_complaints", csv=["complaint_keywords", "complaint_phrases"]
    ),
    "label_complaints": _OutputSpec("label_complaints", csv=["labelled_complaints"]),
    "normalize_businesses": _OutputSpec(
        "normalize_businesses", csv=["normalized_businesses"]
    ),
    "match_requests": _OutputSpec("match_requests", csv=["matches"]),
    "top_hotspots": _OutputSpec("hotspot_report", csv=["top_hotspots"]),
    "cluster_request_text": _OutputSpec("cluster_report", csv=["request_clusters"]),
}

# Record-level outputs of each source, as a mapping from output name to (job, table).
_LINEAGE_OUTPUTS = (
    (
        SERVICE_REQUESTS,
        {
            "clean_requests": ("clean_requests", "clean_requests"),
            "classify_requests": ("classify_requests", "classified_requests"),
            "match_requests": ("match_requests", "matches"),
            "cluster_request_text": ("cluster_report", "request_clusters"),
        },
    ),
    (BUSINESSES, {"clean_businesses": ("clean_businesses", "clean_businesses")}),
    (CHECKINS, {"clean_checkins": ("clean_checkins", "clean_checkins")}),
    (
        REVIEWS,
        {
            "clean_reviews": ("clean_reviews", "clean_reviews"),
            "score_review_sentiment": ("score_review_sentiment", "scored_reviews"),
            "label_complaints": ("label_complaints", "labelled_complaints"),
        },
    ),
)


def run_jobs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    job_names: Collection[str] = tuple(JOBS),
    settings: Settings | None = None,
) -> list[str]:
    """Run any stale jobs among ``job_names`` and their dependencies, and return the names of those that ran.

    All inputs are validated before any job starts. Independent jobs run concurrently. If a job fails,
    jobs that do not depend on it still finish, and the next call resumes from there.
    """
    jobs = _resolve_dependencies(job_names)
    settings = settings or Settings()
    inputs = InputFolder(spark, input_dir, settings.single_line_csv)
    sources = {source.name: source for job in jobs.values() for source in job.sources}
    run_concurrently(
        spark, [partial(inputs.check, source) for source in sources.values()]
    )
    run = Run(inputs, Location(spark, str(output_dir)), settings)

    futures: dict[str, Future[bool]] = {}

    def run_when_ready(name: str) -> bool:
        for upstream in jobs[name].after:
            futures[upstream].result()
        return _run_if_stale(run, name)

    with ThreadPoolExecutor(len(JOBS)) as pool:
        for name in jobs:
            futures[name] = pool.submit(
                inheritable_thread_target(spark)(run_when_ready), name
            )
    return [name for name, future in futures.items() if future.result()]


def count_output_rows(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read back each main output of a completed run and return its row count."""

    def count_rows(spec: _OutputSpec) -> int:
        outputs = OutputFolder(spark, f"{output_dir}/{spec.job}")
        dfs = [*map(outputs.read_csv, spec.csv), *map(outputs.read_table, spec.tables)]
        return sum(df.count() for df in dfs)

    counts = run_concurrently(
        spark, [partial(count_rows, spec) for spec in _MAIN_OUTPUTS.values()]
    )
    return create_literal_df(
        spark, zip(_MAIN_OUTPUTS, counts), "output_name string, row_count bigint"
    )


def trace_record_lineage(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Return each raw record's ``source``, ``position`` (its ``line_no``) and the outputs that contain it.

    The outputs are listed in ``stored_in``, which is empty if a completed run dropped or quarantined the record.
    """
    run = Run(
        InputFolder(spark, input_dir), Location(spark, str(output_dir)), Settings()
    )

    def trace(
        source: SourceSchema, output_tables: dict[str, tuple[str, str]]
    ) -> DataFrame:
        df = run.inputs.records(source).select("line_no")
        for name, table_ref in output_tables.items():
            df = df.join(
                run.table(*table_ref).select("line_no", F.lit(name).alias(name)),
                "line_no",
                "left",
            )
        lineage = df.select(
            F.lit(source.name), "line_no", F.array_compact(F.array(*output_tables))
        )
        return lineage.toDF("source", "position", "stored_in")

    return reduce(
        DataFrame.union,
        run_concurrently(spark, [partial(trace, *entry) for entry in _LINEAGE_OUTPUTS]),
    )


def _resolve_dependencies(job_names: Collection[str]) -> dict[str, Job]:
    required = set(job_names)
    if unknown := required - set(JOBS):
        raise ValueError(f"Unknown jobs: {', '.join(sorted(unknown))}")
    for name in reversed(JOBS):
        if name in required:
            required.update(JOBS[name].after)
    return {name: job for name, job in JOBS.items() if name in required}


def _run_if_stale(run: Run, name: str) -> bool:
    """Run a job unless its completion marker matches its inputs, settings and outputs; return whether it ran.

    The marker is cleared before the job and written after it, so an interrupted job leaves no valid marker.
    Inputs are fingerprinted up front, so that changes made while the job runs are detected next time.
    """
    marker = run.root / "_finished" / f"{name}.json"
    job_dir = run.root / name
    input_fingerprints = _fingerprint_inputs(run, JOBS[name])

    def serialize_state() -> str:
        return json.dumps(
            {**input_fingerprints, "outputs": job_dir.fingerprint()},
            indent=2,
            sort_keys=True,
        )

    if marker.exists() and marker.read_text() == serialize_state():
        log.info("%s is up to date", name)
        return False
    log.info("%s is running", name)
    marker.write_text("")
    with scratch_scope(job_dir.spark):
        JOBS[name].work(run, run.outputs(name))
    marker.write_text(serialize_state())
    return True


def _fingerprint_inputs(run: Run, job: Job) -> dict:
    provided_sources = [
        source for source in job.sources if not run.inputs.uses_default(source)
    ]
    return {
        "sources": {
            source.name: run.inputs.locate(source).fingerprint()
            for source in provided_sources
        },
        "earlier_jobs": {
            upstream: (run.root / upstream).fingerprint() for upstream in job.after
        },
        "settings": {
            setting: getattr(run.settings, setting) for setting in job.settings
        },
    }
