"""Main text extraction for web pages: a conditional random field (CRF) labels leaf blocks as content or boilerplate."""

from __future__ import annotations

from difflib import SequenceMatcher
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbsignal.functions.expressions import deterministic_rand
from curbsignal.llm.block_features import extract_block_features
from curbsignal.llm.crf import ChainCrf, fit_crf
from curbsignal.llm.html_blocks import parse_blocks
from curbsignal.llm.rows import sanitized_text, expand_struct
from curbsignal.llm.words import apply_text_udf
from curbsignal.operators.splits import bounded_sample
from curbsignal.scratch import materialize

_LABELLED_STEP_TYPE = pa.struct(
    {"features": pa.list_(pa.string()), "link": pa.string(), "label": pa.int32()}
)


def train_extractor(labelled_df: DataFrame, max_pages: int = 2000) -> ChainCrf:
    """Train the block classifier on pages with ``html`` and ``main_text`` (one block per line) columns.

    At most ``max_pages`` distinct pages are sampled by hash. Executors parse the pages and label their
    blocks; the few hundred weights are then fitted on the collected features. Nulls are treated as empty
    strings, and a model trained on no blocks extracts nothing.
    """
    pages = labelled_df.select(
        sanitized_text("html").alias("html"),
        sanitized_text("main_text").alias("main_text"),
    )
    pages = materialize(
        pages.distinct().withColumn("draw", deterministic_rand("html", "main_text")),
        "pages",
    )
    sampled_df = bounded_sample(pages, F.col("draw"), max_pages, pages.count())
    label_udf = F.arrow_udf(
        _label_page_batch, "array<struct<features:array<string>,link:string,label:int>>"
    )
    repartitioned_df = sampled_df.repartition(
        labelled_df.sparkSession.sparkContext.defaultParallelism
    )
    feature_table = (
        repartitioned_df.select("draw", label_udf("html", "main_text").alias("steps"))
        .toArrow()
        .sort_by("draw")
    )
    return fit_crf(
        [
            (
                [(step["features"], step["link"]) for step in steps],
                [step["label"] for step in steps],
            )
            for steps in feature_table["steps"].to_pylist()
        ]
    )


def extract_main_text(pages: DataFrame, extractor: ChainCrf) -> DataFrame:
    """Add a ``text`` column with the article blocks from each page's full ``html``, in order, joined by newlines.

    Character references are decoded and whitespace within a block is collapsed to one space; ``<br>`` ends
    a block. Scripts, styles, form controls and hidden elements are ignored. A page that is null, empty or
    has no article yields an empty string. Pages are processed independently, without a shuffle.
    """
    return expand_struct(
        pages,
        apply_text_udf(
            partial(_extract_text_batch, extractor),
            "text string",
            sanitized_text("html"),
        ),
    )


def main_text(html: str, extractor: ChainCrf) -> str:
    """Extract the article text from a single page."""
    elements, blocks = parse_blocks(html)
    labels = extractor.decode(extract_block_features(elements, blocks))
    return "\n".join(block.text for block, label in zip(blocks, labels) if label)


def _extract_text_batch(extractor: ChainCrf, pages: pa.Array) -> dict[str, list[str]]:
    return {"text": [main_text(html, extractor) for html in pages.to_pylist()]}


def _label_page_batch(pages: pa.Array, main_texts: pa.Array) -> pa.Array:
    return pa.array(
        map(_label_page, pages.to_pylist(), main_texts.to_pylist()),
        pa.list_(_LABELLED_STEP_TYPE),
    )


def _label_page(html: str, article: str) -> list[dict]:
    """Return each block's features and label: 1 if it aligns with a line of the article, otherwise 0."""
    elements, blocks = parse_blocks(html)
    lines = [" ".join(line.split()) for line in article.split("\n")]
    alignment = SequenceMatcher(
        None, [block.text for block in blocks], lines, autojunk=False
    )
    article_indices = {
        match.a + i
        for match in alignment.get_matching_blocks()
        for i in range(match.size)
    }
    steps = extract_block_features(elements, blocks)
    return [
        step._asdict() | {"label": int(i in article_indices)}
        for i, step in enumerate(steps)
    ]
