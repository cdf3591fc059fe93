"""Test the queries and the corpus pipeline end to end on the sample tables."""

import html
import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

import corpus_pipeline
from curbsignal.llm import queries, queries_sql
from tests.support import assert_same_rows, run_duckdb_sql

PER_DOCUMENT_QUERIES = [
    queries.mix_to_weights,
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.languages,
    queries.contaminated_documents,
    queries.near_duplicates,
    queries.language_model_scores,
    queries.balanced_shards,
    queries.token_file_round_trip,
]


@pytest.fixture(scope="module")
def answers(spark, small_city):
    query_fns = [corpus_pipeline.run, *PER_DOCUMENT_QUERIES, queries.main_texts]
    with ThreadPoolExecutor(4) as pool:
        return dict(
            zip(
                query_fns,
                pool.map(
                    lambda query: sorted(query(spark, small_city).collect()), query_fns
                ),
            )
        )


@pytest.fixture(scope="module")
def table(spark, small_city):
    return lambda name: {
        row[0]: row for row in queries.read_table(spark, small_city, name).collect()
    }


def test_queries_return_one_row_per_document(answers, table):
    doc_ids = sorted(table("documents"))
    assert all(
        [row.doc_id for row in answers[query]] == doc_ids
        for query in PER_DOCUMENT_QUERIES
    )


def test_quality_verdicts_match_reference_sql(answers, small_city):
    quality_rows = [row.asDict() for row in answers[queries.quality_verdicts]]
    assert_same_rows(
        quality_rows, run_duckdb_sql(queries_sql.QUALITY_VERDICTS, small_city)
    )


def test_held_out_accuracy(answers, table):
    docs, labels = table("documents"), table("labels")
    toxicity_rows = [
        row
        for row in answers[queries.toxicity_scores]
        if row.held_out and row.doc_id in labels
    ]
    assert (
        np.mean([row.predicted == labels[row.doc_id].toxic for row in toxicity_rows])
        > 0.9
    )
    language_rows = [row for row in answers[queries.languages] if row.held_out]
    assert (
        np.mean([row.lang_pred == docs[row.doc_id].lang for row in language_rows])
        > 0.97
    )
    scored_rows = [
        row for row in answers[queries.language_model_scores] if row.held_out
    ]
    assert sum(row.score for row in scored_rows) > 0.9 * sum(
        row.base_score for row in scored_rows
    )
    quality_rows = answers[queries.quality_verdicts]
    labelled_rows = [
        row for row in quality_rows if row.doc_id in labels and not row.base_failed
    ]
    assert (
        np.mean([row.kept == labels[row.doc_id].quality for row in labelled_rows])
        > 0.97
    )
    assert not any(row.kept and row.base_failed for row in quality_rows)


def test_extraction_removes_page_boilerplate(answers, table):
    pages = table("pages")
    for row in answers[queries.main_texts]:
        article = (
            pages[row.page_id].html.partition("<article>")[2].partition("</article>")[0]
        )
        assert (
            row.text.split() == html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )


def test_pipeline_applies_every_stage(answers, table):
    result = answers[corpus_pipeline.run]
    docs = table("documents")
    doc_counts = Counter(row.doc_id for row in result)
    assert (
        all(row[:5] == docs[row.doc_id] for row in result)
        and max(doc_counts.values()) == queries.MAX_EPOCHS
    )

    toxic_ids = {
        row.doc_id for row in answers[queries.toxicity_scores] if row.predicted
    }
    benchmark_texts = [item.text for item in table("benchmark").values()]
    contaminated_ids = {
        doc_id
        for doc_id, row in docs.items()
        if any(text in row.text for text in benchmark_texts)
    }
    assert (
        toxic_ids
        and contaminated_ids
        and not doc_counts.keys() & (toxic_ids | contaminated_ids)
    )
    component_ids = [
        row.component_id
        for row in answers[queries.near_duplicates]
        if row.doc_id in doc_counts
    ]
    assert len(set(component_ids)) == len(component_ids) > len(docs) / 2

    shard_sizes = np.bincount(
        [row.shard for row in result], [row.size for row in result]
    )
    assert len(shard_sizes) == queries.SHARDS
    assert np.abs(shard_sizes - shard_sizes.mean()).max() <= max(
        row.size for row in result
    )
    ordered_ids = [
        row.doc_id for row in sorted(result, key=lambda row: (row.shard, row.slot))
    ]
    assert abs(np.corrcoef(ordered_ids, range(len(ordered_ids)))[0, 1]) < 0.2
