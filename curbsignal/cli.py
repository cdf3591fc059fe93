"""Command-line interface to run batch jobs, merge exports, start a streaming job or run a query."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from curbsignal.jobs.definitions import JOBS, Settings
from curbsignal.jobs.loads import MatchTable, RequestTable
from curbsignal.jobs.run_all import run_jobs
from curbsignal.plans.matching import match_requests
from curbsignal.queries import catalog
from curbsignal.queries.city_data import CityData
from curbsignal.sources import schemas
from curbsignal.sources.files import write_csv, write_json_lines, write_parquet
from curbsignal.streaming import requests, reviews
from curbsignal.streaming.folders import StreamingJobStore, await_all
from curbsignal.streaming.intake import FileIngestor

_WRITERS = {"parquet": write_parquet, "csv": write_csv, "json": write_json_lines}


class _StreamJob(NamedTuple):
    """A streaming job's source schema, start function and loaders for its static inputs."""

    source: schemas.SourceSchema
    start: Callable[..., list[StreamingQuery]]
    needs: Sequence[Callable[[CityData], object]] = ()


_STREAMS = {
    "ingest_reviews": _StreamJob(
        schemas.REVIEWS, reviews.ingest_reviews, [CityData.clean_businesses]
    ),
    "ingest_review_lines": _StreamJob(
        schemas.REVIEW_LINES, reviews.ingest_review_lines, [CityData.clean_businesses]
    ),
    "feed_sentiment": _StreamJob(
        schemas.REVIEW_FEED,
        reviews.score_feed,
        [CityData.clean_businesses, CityData.lexicon],
    ),
    "complaint_topics": _StreamJob(
        schemas.REVIEWS, reviews.count_complaint_topics, [CityData.clean_businesses]
    ),
    "clean_requests": _StreamJob(schemas.SERVICE_REQUESTS, requests.clean_requests),
    "match_requests": _StreamJob(
        schemas.SERVICE_REQUESTS, requests.match_arrivals, [CityData.business_index]
    ),
    "cell_density": _StreamJob(
        schemas.SERVICE_REQUESTS, requests.track_cell_density, [CityData.business_index]
    ),
    "classify_requests": _StreamJob(
        schemas.REQUEST_EXPORTS,
        requests.classify_exports,
        [lambda data: data.service_classifier],
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("curbsignal").setLevel(logging.INFO)
    try:
        options.command(options)
    except (FileNotFoundError, ValueError) as exc:
        print(f"curbsignal: {exc}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="curbsignal", description=__doc__)
    commands = parser.add_subparsers(required=True)
    input_parser = argparse.ArgumentParser(add_help=False)
    input_parser.add_argument(
        "--input", required=True, help="folder with the raw sources"
    )

    run = commands.add_parser(
        "run", parents=[input_parser], help="run the batch jobs that are out of date"
    )
    run.add_argument(
        "--output", required=True, help="folder for the outputs, one sub-folder per job"
    )
    run.add_argument(
        "--jobs", nargs="+", choices=JOBS, default=list(JOBS), metavar="JOB"
    )
    run.add_argument("--city", default=Settings.city)
    run.add_argument("--radius-miles", type=float, default=Settings.radius_miles)
    run.add_argument(
        "--cluster-names", nargs="+", default=[], help="names, largest cluster first"
    )
    run.add_argument(
        "--null-markers", nargs="+", default=[], help="request values to read as null"
    )
    run.add_argument(
        "--single-line-csv",
        action="store_true",
        help="no quoted line breaks: split CSV files",
    )
    run.set_defaults(command=_run_command)

    merge = commands.add_parser(
        "merge",
        parents=[input_parser],
        help="merge request exports into a stored table",
    )
    merge.add_argument("table", choices=["requests", "matches"])
    merge.add_argument(
        "--output",
        required=True,
        help="folder of the table, which the first merge starts",
    )
    merge.set_defaults(command=_merge_command)

    stream = commands.add_parser(
        "stream", parents=[input_parser], help="start or resume a streaming job"
    )
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument(
        "--inbox", required=True, help="folder in which new files arrive"
    )
    stream.add_argument(
        "--format", choices=[*_WRITERS, "text"], default="parquet", help="their format"
    )
    stream.add_argument(
        "--output", required=True, help="folder for the job's tables and checkpoints"
    )
    stream.add_argument(
        "--interval", help='such as "5 minutes"; without it, stop when all is done'
    )
    stream.set_defaults(command=_stream_command)

    query = commands.add_parser(
        "query", parents=[input_parser], help="answer one query"
    )
    query.add_argument("name", choices=catalog(), metavar="NAME")
    query.add_argument(
        "--output",
        help="folder to write NAME into; by default the first rows are shown",
    )
    query.add_argument("--format", choices=_WRITERS, default="parquet")
    query.set_defaults(command=_query_command)

    commands.add_parser("list", help="list the jobs and queries").set_defaults(
        command=_list_command
    )
    return parser


def _get_spark_session() -> SparkSession:
    builder = SparkSession.builder.appName("curbsignal").config(
        "spark.ui.enabled", "false"
    )
    return SparkSession.getActiveSession() or builder.getOrCreate()


def _run_command(options: argparse.Namespace) -> None:
    settings = Settings(
        options.city,
        options.radius_miles,
        dict(enumerate(options.cluster_names)),
        options.null_markers,
        options.single_line_csv,
    )
    executed_jobs = run_jobs(
        _get_spark_session(), options.input, options.output, options.jobs, settings
    )
    print(
        f"Ran {', '.join(executed_jobs)}."
        if executed_jobs
        else "Everything is up to date."
    )


def _merge_command(options: argparse.Namespace) -> None:
    data = CityData(_get_spark_session(), options.input)
    existing_df = data.read(schemas.SERVICE_REQUESTS)
    exports_df = data.read(schemas.REQUEST_EXPORTS)
    if options.table == "requests":
        table = RequestTable(data.spark, options.output)
        table.start(existing_df)
        table.merge(exports_df)
    else:
        table = MatchTable(data.spark, options.output)
        index = data.business_index()
        table.start(match_requests(data.unique_requests(), index))
        table.merge(exports_df, existing_df, index)
    print(f"The table holds {table.read().count():,} {options.table}.")


def _stream_command(options: argparse.Namespace) -> None:
    spark = _get_spark_session()
    source, start_job, loaders = _STREAMS[options.job]
    data = CityData(spark, options.input)
    store = StreamingJobStore(spark, options.output, options.interval)
    # Ingest the existing files first so that the job knows which columns they have.
    await_all(
        [
            FileIngestor(
                source,
                options.inbox,
                options.format,
                StreamingJobStore(spark, options.output),
            ).start()
        ]
    )
    ingestor = FileIngestor(source, options.inbox, options.format, store)
    active_queries = start_job(
        ingestor.rows(), *(load(data) for load in loaders), store
    )
    await_all(
        [*active_queries, ingestor.start()] if options.interval else active_queries
    )


def _query_command(options: argparse.Namespace) -> None:
    result_df = catalog()[options.name](_get_spark_session(), options.input)
    if options.output:
        _WRITERS[options.format](result_df, f"{options.output}/{options.name}")
    else:
        result_df.show(truncate=40)


def _list_command(_: argparse.Namespace) -> None:
    sections = {
        "Batch jobs": {name: job.work for name, job in JOBS.items()},
        "Streaming jobs": {name: job.start for name, job in _STREAMS.items()},
        "Queries": catalog(),
    }
    lines = []
    for title, functions in sections.items():
        lines.append(f"{title}:")
        lines += [
            f"  {name}: {function.__doc__.splitlines()[0]}"
            for name, function in functions.items()
        ]
    print("\n".join(lines))
