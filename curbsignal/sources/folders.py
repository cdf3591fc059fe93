"""Input and output directory layouts for jobs."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from curbsignal.execution import collect_bounded
from curbsignal.filesystem import Location
from curbsignal.functions.sentiment import Lexicon, LexiconEntry
from curbsignal.operators.ranking import Order
from curbsignal.scratch import scratch_folder
from curbsignal.sources import schemas
from curbsignal.sources.files import (
    CSV_READ_OPTIONS,
    write_csv,
    write_json_lines,
    write_parquet,
)
from curbsignal.sources.raw import RawFormat, filter_well_formed
from curbsignal.sources.schemas import SourceSchema
from curbsignal.sources.word_lists import get_default_lexicon, get_default_stop_words

log = logging.getLogger(__name__)

# Word lists are embedded in the query plan, so their size is limited.
MAX_WORD_LIST_SIZE = 200_000

_LEXICON_KIND_ALIASES = dict.fromkeys(("idiom", "emoticon", "emoji"), "valence")
_FORMAT_BY_SUFFIX = {
    "parquet": "parquet",
    "csv": "csv",
    "json": "json",
    "jsonl": "json",
}


class InputFolder:
    """A folder with one file or sub-folder per source, such as ``service_requests.csv``.

    A CSV file may hold quoted line breaks, and so is read by one task. If ``single_line_csv`` promises
    that none does, many tasks share each file.
    """

    def __init__(
        self, spark: SparkSession, path: str, single_line_csv: bool = False
    ) -> None:
        self.spark = spark
        self.root = Location(spark, str(path))
        self.single_line_csv = single_line_csv
        self._formats: dict[str, RawFormat] = {}

    def uses_default(self, source: SourceSchema) -> bool:
        """Return whether ``source`` is a missing word list that falls back to the built-in default."""
        is_word_list = source in (schemas.STOP_WORDS, schemas.SENTIMENT_LEXICON)
        return is_word_list and not any(
            (self.root / name).exists() for name in _candidate_file_names(source)
        )

    def locate(self, source: SourceSchema) -> Location:
        """Return the path of ``source``, or raise ``FileNotFoundError`` if it is missing."""
        file_names = _candidate_file_names(source)
        for name in file_names:
            if (self.root / name).exists():
                return self.root / name
        raise FileNotFoundError(
            f"{self.root.path} holds none of: {', '.join(file_names)}"
        )

    def format_of(self, source: SourceSchema) -> str:
        """Return the file format of ``source``: ``parquet``, ``csv`` or ``json``."""
        return _FORMAT_BY_SUFFIX[self.locate(source).path.rpartition(".")[2]]

    def check(self, source: SourceSchema) -> None:
        """Raise an error if ``source`` or any of its required columns is missing."""
        if not self.uses_default(source):
            self._format(source)

    def records(self, source: SourceSchema) -> DataFrame:
        """Read all records, to be split by :func:`raw.filter_well_formed` and :func:`raw.filter_malformed`."""
        return self._format(source).read(self.spark, self.locate(source).path)

    def read(self, source: SourceSchema, null_markers: Sequence[str] = ()) -> DataFrame:
        """Read the well-formed rows of ``source`` with declared types and standardized column names.

        Undeclared columns in text formats are read as strings, and nested JSON values as JSON strings.
        """
        return filter_well_formed(self.records(source), null_markers)

    def copy_as_text(
        self, source: SourceSchema, file_format: str, target: InputFolder
    ) -> None:
        """Export ``source`` to ``target`` as ``csv`` or ``json`` lines for data exchange."""
        write_fn = {"csv": write_csv, "json": write_json_lines}[file_format]
        write_fn(self.read(source), (target.root / f"{source.name}.{file_format}").path)

    def stop_words(self, max_size: int = MAX_WORD_LIST_SIZE) -> list[str]:
        """Load the stop words excluded from keyword reports and text models."""
        if self.uses_default(schemas.STOP_WORDS):
            return get_default_stop_words()
        words_df = self.read(schemas.STOP_WORDS).select("word").dropna()
        return sorted(
            row.word for row in collect_bounded(words_df, max_size, "stop words")
        )

    def lexicon(
        self,
        source: SourceSchema = schemas.SENTIMENT_LEXICON,
        max_size: int = MAX_WORD_LIST_SIZE,
    ) -> Lexicon:
        """Load the sentiment lexicon of valence words, boosters and negators."""
        if self.uses_default(source):
            return get_default_lexicon()
        entries_df = self.read(source).select("token", "kind", "weight").dropna()
        rows = collect_bounded(entries_df, max_size, "lexicon entries")
        return {
            token: LexiconEntry(_LEXICON_KIND_ALIASES.get(kind, kind), weight)
            for token, kind, weight in rows
        }

    def _format(self, source: SourceSchema) -> RawFormat:
        """Return the source's ``RawFormat``, cached because discovering JSON columns requires a full scan."""
        if source.name not in self._formats:
            path = self.locate(source).path
            file_format = self.format_of(source)
            options = (
                {"multiLine": not self.single_line_csv} if file_format == "csv" else {}
            )
            self._formats[source.name] = RawFormat.of_files(
                self.spark, source, path, file_format, **options
            )
        return self._formats[source.name]


class OutputFolder:
    """An output directory with a separate path for each result.

    ``tables/<name>`` holds typed Parquet for downstream jobs, ``csv/<name>`` holds exports for users
    and external tools, and ``figures/<name>.json`` holds job metrics.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.root = Location(spark, str(path))

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> OutputFolder:
        """Create a temporary output folder that lasts for the lifetime of the Spark application."""
        return cls(spark, scratch_folder(spark, "outputs").path)

    def table_path(self, name: str) -> str:
        """Return the path of the named Parquet output."""
        return (self.root / "tables" / name).path

    def csv_path(self, name: str) -> str:
        """Return the path of the named CSV output."""
        return (self.root / "csv" / name).path

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named Parquet output and return a DataFrame that reads from it."""
        return write_parquet(df, self.table_path(name))

    def write_csv(self, name: str, df: DataFrame) -> None:
        """Overwrite the named CSV output."""
        write_csv(df, self.csv_path(name))

    def publish(self, name: str, df: DataFrame, order_by: Order = ()) -> DataFrame:
        """Compute ``df`` once, write it as both Parquet and CSV, and return the Parquet table."""
        parquet_df = self.write_table(name, df)
        self.write_csv(name, parquet_df.orderBy(*order_by) if order_by else parquet_df)
        return parquet_df

    def read_table(self, name: str) -> DataFrame:
        """Read a Parquet output of an upstream job."""
        return self.spark.read.parquet(self.table_path(name))

    def read_csv(self, name: str) -> DataFrame:
        """Read a CSV output of an upstream job, with all columns as strings."""
        return self.spark.read.options(**CSV_READ_OPTIONS).csv(self.csv_path(name))

    def report(self, name: str, **metrics: object) -> None:
        """Log a job's metrics and write them as JSON alongside its outputs."""
        metrics_json = json.dumps(metrics)
        log.info("%s: %s", name, metrics_json)
        (self.root / "figures" / f"{name}.json").write_text(metrics_json + "\n")


def _candidate_file_names(source: SourceSchema) -> list[str]:
    return [f"{source.name}.{suffix}" for suffix in _FORMAT_BY_SUFFIX]
