"""Test every operator and stage on nulls, edge-case texts, duplicates, column name collisions and empty input."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from curbsignal.llm import (
    decontamination,
    html_extraction,
    language_id,
    language_model,
    quality,
    toxicity,
)
from curbsignal.llm.crf import ChainCrf
from curbsignal.llm.mixing import mix_sources
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENT_SCHEMA,
    build_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import create_df, records

ROWS = build_edge_case_rows()
LABELS = [(50, 1), (50, 0), (3, 0), (0, 1), (10, 0), (None, 1), (4, None)]
BENCHMARK_ITEMS = [
    (1, generate_text(2, 80)),
    (1, generate_text(2, 80)),
    (None, generate_text(3, 80)),
    (2, None),
    (3, ""),
    (4, "one"),
]


def score_toxicity(docs):
    model = toxicity.train_toxicity_model(
        docs, create_df(docs.sparkSession, "doc_id long, toxic int", LABELS)
    )
    return toxicity.score_toxicity(docs, model)


def identify_language(docs):
    return language_id.identify_language(docs, language_id.train_dictionaries(docs))


def score_perplexity(docs):
    return language_model.score_texts(docs, language_model.train_language_model(docs))


# Operators that return one row per input row, each paired with the conflicting columns it overwrites.
ANNOTATORS = {
    "quality": (quality.apply_quality_rules, {"kept"}),
    "toxicity": (score_toxicity, {"score"}),
    "language": (identify_language, set()),
    "perplexity": (score_perplexity, {"score"}),
}


@pytest.fixture(scope="module", params=[ROWS, []], ids=["awkward", "empty"])
def rows(request):
    return request.param


@pytest.fixture(scope="module")
def docs(spark, rows):
    return add_conflicting_columns(create_df(spark, DOCUMENT_SCHEMA, rows)).coalesce(2)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    create_df(spark, "doc_id long, toxic int", LABELS[1:3] + LABELS[4:]).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_df(spark, "item_id long, text string", BENCHMARK_ITEMS).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def check_passthrough_and_count_documents(
    result: list[dict], overwritten_columns=()
) -> Counter:
    """Assert that passthrough columns are unchanged, then count the occurrences of each document."""
    for row in result:
        assert row["tags"] == {"a": 1}
        assert {name for name in CONFLICTING_COLUMN_NAMES if row[name] != name} == set(
            overwritten_columns
        )
    return Counter(
        (row["doc_id"], row["text"], row["lang"], row["source"]) for row in result
    )


@pytest.mark.parametrize("name", ANNOTATORS)
def test_annotator_preserves_rows_and_adds_non_null_columns(docs, rows, name):
    annotate, overwritten_columns = ANNOTATORS[name]
    annotated_df = annotate(docs)
    result = records(annotated_df)
    added_columns = set(annotated_df.columns) - set(docs.columns) | overwritten_columns
    assert check_passthrough_and_count_documents(
        result, overwritten_columns
    ) == Counter(rows)
    assert all(
        row[column] is not None and row[column] == row[column]
        for row in result
        for column in added_columns
    )


def test_html_extraction_overwrites_text_and_accepts_arbitrary_input(docs, rows):
    pages_df = docs.withColumn("html", F.col("text"))
    result = records(
        html_extraction.extract_main_text(pages_df, ChainCrf({"bias": 1.0}, {}))
    )
    expected = [
        (doc_id, " ".join((text or "").split()), lang, source)
        for doc_id, text, lang, source in rows
    ]
    assert check_passthrough_and_count_documents(result) == Counter(expected)


def test_mixing_two_epochs_includes_each_non_blank_row_twice(docs, rows):
    mix = mix_sources(
        docs, {"s0": 1, "s1": 1, "": 1, None: 1, "absent": 5}, volume=2, shards=2
    )
    sampled_counts = check_passthrough_and_count_documents(
        records(mix.rows), {"epoch", "shard"}
    )
    non_blank_counts = Counter(row for row in rows * 2 if (row[1] or "").strip())
    assert non_blank_counts <= sampled_counts <= Counter(rows * 2)


def test_leaks_are_flagged_by_text_not_doc_id(spark, docs, rows):
    benchmark_df = decontamination.split_question_answer(
        create_df(spark, "item_id long, text string", BENCHMARK_ITEMS)
    )
    flagged_df = decontamination.flag_leaks(
        docs, decontamination.find_leaks(docs, benchmark_df)
    )
    expected = [
        (row[0], int(row[1] in (generate_text(2, 80), generate_text(3, 80))))
        for row in rows
    ]
    assert Counter(flagged_df.select("doc_id", "leaked_items").collect()) == Counter(
        expected
    )
    assert decontamination.find_leaks(docs, benchmark_df.limit(0)).count() == 0


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_preserves_columns_and_returns_expected_rows(
    spark, docs, rows, tables, name, stage
):
    result_df = stage(spark, docs, tables)
    assert sorted(result_df.columns) == sorted(docs.columns)
    doc_counts = check_passthrough_and_count_documents(
        records(result_df), {"size", "shard", "slot"} if name == "sharding" else ()
    )
    if name == "near_dedup":
        assert doc_counts == Counter(
            {row for row in rows if row[0] == 0 or (row[1] or "").strip()}
        )
    elif name == "decontamination":
        assert doc_counts == Counter(
            row
            for row in rows
            if row[1] not in (generate_text(2, 80), generate_text(3, 80))
        )
    elif name == "mixing":
        assert doc_counts <= Counter(rows * 2) and bool(doc_counts) == bool(rows)
    else:
        assert doc_counts == Counter(rows)
