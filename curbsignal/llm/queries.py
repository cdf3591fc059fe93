"""Corpus operators applied to full tables with production settings, as ``query(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents``, ``labels``, ``benchmark`` and ``pages``. Queries that
train a model hold out one fold of the ids and flag it, so that their accuracy can be evaluated.
"""

from __future__ import annotations

import os
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbsignal.execution import collect_bounded
from curbsignal.llm import (
    decontamination,
    html_extraction,
    language_id,
    language_model,
    mixing,
    quality,
    sharding,
    simhash,
    token_files,
    toxicity,
)
from curbsignal.llm.page_layouts import generate_labelled_pages
from curbsignal.llm.rows import sanitized_text, word_count
from curbsignal.scratch import materialize, scratch_folder

SOURCE_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5
MAX_EPOCHS = 2
MAX_SOURCES = 100_000
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
SHARDS = 24
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. Null ids are in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def source_weights(docs: DataFrame) -> dict[str | None, float]:
    """Assign ``SOURCE_WEIGHTS`` cyclically to the sources, sorted by code point with null last."""
    sources = collect_bounded(
        docs.select(F.col("source").cast("string")).distinct(), MAX_SOURCES, "sources"
    )
    names = sorted(
        (row.source for row in sources), key=lambda name: (name is None, name)
    )
    return dict(zip(names, cycle(SOURCE_WEIGHTS)))


def fit_toxicity(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on ``docs``, excluding labels in the held-out fold."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return toxicity.train_toxicity_model(docs, labels.filter(~in_fold(0, 5)))


def find_benchmark_leaks(docs: DataFrame, data_dir: str) -> DataFrame:
    """Return the (document, benchmark item) pairs where the document leaks the item."""
    benchmark_items = decontamination.split_question_answer(
        read_table(docs.sparkSession, data_dir, "benchmark")
    )
    return decontamination.find_leaks(docs, benchmark_items)


def mix_to_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words that a weighted source mix samples from each document, including repeats."""
    docs = read_table(spark, data_dir, "documents")
    size = word_count(sanitized_text()).alias("size")
    row_id = F.monotonically_increasing_id().alias("row")
    doc_sizes = materialize(
        docs.select("doc_id", F.col("source").cast("string"), size, row_id), "sizes"
    )
    mix = mixing.mix_sources(
        doc_sizes, source_weights(doc_sizes), MIX_VOLUME, MAX_EPOCHS, size=F.col("size")
    )
    usage = mix.rows.groupBy("row").agg(
        F.sum("size").alias("taken"), F.count("*").alias("uses")
    )
    targets = F.broadcast(mix.sources.withColumnRenamed("source", "listed"))
    return (
        doc_sizes.join(usage, "row", "left")
        .fillna(0, ["taken", "uses"])
        .join(targets, F.col("source").eqNullSafe(F.col("listed")))
        .select("doc_id", "size", "source_size", "target", "taken", "uses", "source")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality rules."""
    evaluated = quality.apply_quality_rules(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    base_failed = (F.col("n_words") < 50) | (
        100 * F.col("n_repeat_words") > 50 * F.col("n_words")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    is_kept = (F.col("kept") & ~base_failed).alias("kept")
    return evaluated.select(
        "doc_id", *count_cols, base_failed.alias("base_failed"), is_kept, "failed_rules"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, fit_toxicity(docs, data_dir))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", in_fold(0, 5).alias("held_out"), "score", predicted, "margin"
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, report the margin as ``score``, and flag low-confidence predictions."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    dictionaries = language_id.train_dictionaries(docs.filter(~held_out))
    return language_id.identify_language(
        docs.select("doc_id", "text"), dictionaries
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("closest_lang").alias("lang_pred"),
        F.col("margin").alias("score"),
        (F.col("lang_pred") == language_id.UNDETERMINED).alias("rejected"),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, and count the items in each."""
    docs = read_table(spark, data_dir, "documents")
    return decontamination.flag_leaks(docs, find_benchmark_leaks(docs, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest id in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    groups = simhash.near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log-probability and perplexity under a trigram model of the corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = in_fold(2, 7)
    model = language_model.train_language_model(docs.filter(~held_out))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    scored = language_model.score_texts(docs, model).withColumn("held_out", held_out)
    count_cols = ["n_tokens", "n_known", train_tokens]
    return scored.select(
        "doc_id", "held_out", *count_cols, "base_score", "score", "perplexity"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing the shards by size in bytes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return sharding.assign_shards(docs, SHARDS).select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    extractor = html_extraction.train_extractor(generate_labelled_pages(spark))
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted = html_extraction.extract_main_text(pages, extractor)
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def token_file_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files and read them back, returning each document's offset, length and token id checksum."""
    path = scratch_folder(spark, "tokens").path
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    token_files.write_tokens(
        read_table(spark, data_dir, "documents"), path, tokenizer_path, END_ID
    )
    stored = token_files.read_tokens(spark, path)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
