"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Every stage has the signature ``stage(spark, docs, sf_dir)``, where ``sf_dir`` holds the ``documents``,
``labels`` and ``benchmark`` tables. Each stage's output is written to Parquet and read by the next, so
losing an executor recomputes at most the current stage. All stages except the last preserve their input
columns, and every stage accepts an empty DataFrame.

Usage: ``spark-submit corpus_pipeline.py TABLES OUTPUT``.
"""

from __future__ import annotations

import argparse

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbsignal.llm import decontamination, mixing, queries, sharding, simhash, toxicity
from curbsignal.llm.rows import sanitized_text, word_count
from curbsignal.scratch import scratch_folder, scratch_scope
from curbsignal.sources.files import write_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents and drop those it flags. Empty texts are kept."""
    return toxicity.drop_toxic(docs, queries.fit_toxicity(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each SimHash group. Null and empty texts form one group."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_leaks(docs, queries.find_benchmark_leaks(docs, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return a shuffled, weighted mix of the sources, with one row each time a document is sampled.

    A null source comes last when weights are assigned, and sources with no words are excluded.
    """
    nested_df = docs.select("doc_id", "source", F.struct("*").alias("document"))
    weights = queries.source_weights(docs)
    num_words = word_count(sanitized_text("document.text"))
    mix = mixing.mix_sources(
        nested_df, weights, queries.MIX_VOLUME, queries.MAX_EPOCHS, size=num_words
    )
    return mix.rows.select("document.*")


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace the ``size``, ``shard`` and ``slot`` columns, preserving the stored mix's row order."""
    return sharding.assign_shards(docs, queries.SHARDS, _file_order_columns(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages and return the training corpus: each sampled document with its shard and slot."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_path = scratch_folder(spark, name).path
        with scratch_scope(spark):
            docs = write_parquet(stage(spark, docs, sf_dir), stage_path)
    return docs


def main() -> None:
    """Build the training corpus from a folder of tables and write one sub-folder per shard."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="folder with documents, labels and benchmark, as Parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    options = parser.parse_args()
    spark = (
        SparkSession.builder.appName("corpus-pipeline")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    sharding.write_shards(run(spark, options.tables), options.output)


def _file_order_columns(docs: DataFrame) -> list[Column]:
    """Return the file name and row index columns, or ``[]`` if ``docs`` is not a direct Parquet scan."""
    try:
        metadata = docs.metadataColumn("_metadata")
        order_cols = [metadata.file_name, metadata.row_index]
        docs.select(*order_cols)
    except AnalysisException:
        return []
    return order_cols


if __name__ == "__main__":
    main()
