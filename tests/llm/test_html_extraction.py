"""Test HTML block parsing, the CRF against brute-force enumeration, and extraction from synthetic pages."""

import math
import random
from itertools import product

import pytest

from curbsignal.llm.crf import ChainCrf, SequenceStep, fit_crf
from curbsignal.llm.html_blocks import parse_blocks
from curbsignal.llm.html_extraction import extract_main_text, main_text, train_extractor
from curbsignal.llm.page_layouts import generate_labelled_pages

FIRST_PARAGRAPH = "The ferry left the north pier an hour late, after the crew had cleared ice from both of its ramps."
SECOND_PARAGRAPH = "Passengers were offered tea & biscuits, and most of them said that they had not minded the wait."
ARTICLE_HTML = f"<h1>Ferry runs late</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH.replace('&', '&amp;')}</p>"
USER_COMMENT = "I was on that boat, and I have to say that it was the best crossing that I have had in many years."
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/news">News</a><li><a href="/sport">Sport</a></ul>'

# Layouts that do not appear in the training data.
PAGE_LAYOUTS = {
    "semantic": f"""<header><h1>Harbour Post</h1><nav>{MENU_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>
        <section id="comments"><h2>3 replies</h2>{f"<article><p>{USER_COMMENT}</p></article>" * 3}</section></main>
        <aside><p>{USER_COMMENT}</p></aside><footer>&copy; 2025 Harbour Post</footer>""",
    "classes": f"""<div id="cookieBar"><p>This site uses cookies to improve your visit.</p>
        <button>OK</button></div><div class="with-sidebar">
        <div class="post-body">{ARTICLE_HTML}<div class="ad_unit">Cheap boats!</div></div>
        <div id="rightSidebar"><p>{USER_COMMENT}</p></div></div>
        <div class="user-comments"><p>{USER_COMMENT}</p></div>""",
    "table": f"""<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td><a href="/a">More ferry stories</a>
        <tr><td>&copy; Harbour Post. All rights reserved.</table>""",
    "wrapped in a form": f"""<form id="page"><div role="navigation">{MENU_HTML}</div><div>{ARTICLE_HTML}</div>
        <div role="contentinfo">Published daily by the harbour office.</div></form>""",
    "meaningless classes": f"""<div class="a1"><div class="b7">Harbour Post</div>{MENU_HTML}</div><div class="c3">
        <div class="d9">{ARTICLE_HTML}</div><div class="e2"><h3>Reader comments</h3>
        {f'<div class="f4"><b>Sam</b><p>{USER_COMMENT}</p></div>' * 4}</div></div><div class="g5">{MENU_HTML}</div>""",
    "named header": f"""<header class="main-header"><h1>Harbour Post</h1><p>{USER_COMMENT}</p></header>
        <div id="content">{ARTICLE_HTML.replace("<h1>", '<h1 id="related-news">')}</div>""",
    "nothing else": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def extractor(spark):
    return train_extractor(generate_labelled_pages(spark))


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<p> a\n\t<b>b</b>c&nbsp;&lt;&#233;&#x41;&amp;amp; <br>d<p>e",
            ["a bc <éA&amp;", "d", "e"],
        ),
        (
            '<title>t</title><script>"</p>x"</script><style>p{}</style><!-- <p>c -->seen',
            ["seen"],
        ),
        (
            "<div hidden><div>a</div>b</div><p style='display: none'>c</p><svg><text>d</text></svg>e",
            ["e"],
        ),
        ("<ul><li hidden>a<li>b</ul><div><button>c</div>d", ["b", "d"]),
        ("</div></html>a<![if x]>b<![odd[ c ]]><div>1 < 2", ["ab", "1 < 2"]),
        ("<p>&#" + "9" * 5_000 + ";</p>", ["�"]),
        ("", []),
    ],
)
def test_parse_blocks_returns_visible_text(html, expected):
    assert [block.text for block in parse_blocks(html)[1]] == expected


def compute_path_score(model: ChainCrf, steps: list[SequenceStep], labels) -> float:
    return sum(
        model.transitions[step.link][prev_label][label]
        + label * sum(map(model.weights.get, step.features))
        for step, prev_label, label in zip(steps, (0, *labels), labels)
    )


def generate_random_examples(count: int) -> list[tuple[list[SequenceStep], list[int]]]:
    rng = random.Random(3)
    lengths = [rng.randrange(7) for _ in range(count)]
    return [
        (
            [SequenceStep(rng.sample("abcd", 2), rng.choice("xy")) for _ in range(n)],
            rng.choices((0, 1), k=n),
        )
        for n in lengths
    ]


def test_crf_fit_converges_and_viterbi_finds_best_path():
    examples = generate_random_examples(25)
    model = fit_crf(examples, penalty=1.0, iterations=400)

    def objective(weights: dict[str, float]) -> float:
        candidate = model._replace(weights=weights)
        total = -sum(value**2 for value in weights.values()) / 2
        for steps, labels in examples:
            path_scores = [
                compute_path_score(candidate, steps, path)
                for path in product((0, 1), repeat=len(steps))
            ]
            total += compute_path_score(candidate, steps, labels) - math.log(
                sum(map(math.exp, path_scores))
            )
        return total

    for feature, delta in product("abcd", (-0.02, 0.02)):
        assert objective(
            model.weights | {feature: model.weights[feature] + delta}
        ) < objective(model.weights)
    for steps, _ in examples:
        best_score = max(
            compute_path_score(model, steps, path)
            for path in product((0, 1), repeat=len(steps))
        )
        assert compute_path_score(model, steps, model.decode(steps)) == pytest.approx(
            best_score
        )


@pytest.mark.parametrize("layout", PAGE_LAYOUTS)
def test_extracts_article_from_unseen_layouts(extractor, layout):
    assert (
        main_text(PAGE_LAYOUTS[layout], extractor)
        == f"Ferry runs late\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


def test_recall_and_precision_on_held_out_pages(spark, extractor):
    rows = extract_main_text(
        generate_labelled_pages(spark, 300, seed=7), extractor
    ).collect()
    actual = {(row.html, line) for row in rows for line in row.text.splitlines()}
    expected = {(row.html, line) for row in rows for line in row.main_text.splitlines()}
    assert (
        len(actual & expected) / len(expected) > 0.97
        and len(actual & expected) / len(actual) > 0.95
    )


def test_handles_long_deeply_nested_and_boilerplate_only_pages(extractor):
    assert (
        main_text(
            f"<nav>{MENU_HTML}</nav><footer>&copy; Harbour Post</footer>", extractor
        )
        == ""
    )
    assert main_text("<p>Just one line.</p>", extractor) == "Just one line."
    assert (
        main_text(f"<article>{ARTICLE_HTML * 3_000}</article>", extractor).count("\n")
        == 3 * 3_000 - 1
    )
    assert (
        main_text(f"<article>{f'<div>{FIRST_PARAGRAPH}' * 5_000}", extractor).count(
            FIRST_PARAGRAPH
        )
        == 5_000
    )


def test_extractor_trained_on_empty_data_returns_empty_text(spark):
    assert (
        main_text(ARTICLE_HTML, train_extractor(generate_labelled_pages(spark, 0)))
        == ""
    )
