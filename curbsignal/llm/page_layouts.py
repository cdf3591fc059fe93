"""Synthetic labelled pages for training an extractor when no hand-labelled data is available.

Each page embeds an article with known text in boilerplate: menus, notices, adverts, sidebars, comments and
footers. The markup uses semantic tags, descriptive class names, or neither. The classifier relies on text
structure and barely on vocabulary, so filler words work for any language.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from curbsignal.functions.expressions import SEED

# Semantic tags and common CSS class names for each page region.
_REGIONS = {
    "header": ("header", "header site-header masthead top-bar"),
    "menu": ("nav", "nav menu main-menu navbar breadcrumbs"),
    "notice": ("div dialog", "cookie-notice consent banner notice alert"),
    "advert": ("div aside", "ad ad-slot advertisement sponsored promo"),
    "sidebar": ("aside", "sidebar widget-area related right-rail"),
    "sharing": ("div footer nav", "share social-links tags related-posts pagination"),
    "comments": ("section div", "comments comment-list discussion responses"),
    "footer": ("footer", "footer site-footer copyright legal"),
    "column": ("main", "main content-area container column"),
    "article": ("article main", "article post entry story content"),
    "heading": ("header", "entry-header article-head title"),
    "body": ("div section", "entry-content article-body text"),
}
_FILLER_WORDS = "lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor ut labore".split()


def generate_labelled_pages(
    spark: SparkSession, num_pages: int = 1000, seed: int = SEED
) -> DataFrame:
    """Generate synthetic pages in varied layouts, with ``html`` and ``main_text`` columns."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [
                    generate_page(f"{seed}/{page_id}")
                    for page_id in batch["id"].to_pylist()
                ]
            )

    return spark.range(num_pages).mapInArrow(
        generate_batches, "html string, main_text string"
    )


def generate_page(seed: str) -> dict[str, str]:
    """Generate the ``html`` and ``main_text`` of a single page."""
    builder = _PageBuilder(seed)
    return {"html": builder.whole(), "main_text": "\n".join(builder.main_blocks)}


class _PageBuilder:
    def __init__(self, seed: str) -> None:
        self.chance = random.Random(seed)
        self.main_blocks = []
        self.style = self.one_of("semantic", "semantic", "named", "named", "bare")
        self.paragraph_tag = self.one_of("p", "p", "p", "div")

    def whole(self) -> str:
        if self.happens(0.1):
            return (
                self.article()
                if self.happens(0.3)
                else self.main(self.one_of("p", "body", "html"), 1, 14)
            )
        top = self.some(self.notice, self.header, self.menu, self.advert)
        main_column = self.some(self.menu, share=0.2) + self.some(
            self.article, share=0.95
        )
        main_column += self.some(
            self.sharing, self.advert, self.comments, self.form, share=0.35
        )
        columns = [
            self.region("column", main_column) if self.happens(0.5) else main_column,
            self.some(self.sidebar),
        ]
        self.chance.shuffle(columns)
        body = (
            top
            + "".join(columns)
            + self.some(self.footer, share=0.85)
            + self.some(self.notice, share=0.2)
        )
        if self.happens(0.4):
            body = f'<div class="{self.one_of("page", "wrapper", "has-sidebar")}">{body}</div>'
        return f"<html><body>{body}</body></html>"

    def article(self) -> str:
        heading = (
            self.main(self.one_of("h1", "h1", "h1", "h2"), 1, 12)
            if self.happens(0.9)
            else ""
        )
        heading += self.some(lambda: self.main("p", 8, 30), share=0.15)
        max_paragraph_words = self.one_of(12, 60, 60, 150)
        body = "".join(
            self.passage(max_paragraph_words)
            for _ in range(self.one_of(1, 1, 2, 3, 5, 8))
        )
        has_wrapper = self.happens(0.92)
        heading = (
            self.region("heading", heading)
            if has_wrapper and self.happens(0.3)
            else heading
        )
        body = self.region("body", body) if self.happens(0.4) else body
        html = heading + body + self.some(self.sharing, self.comments, share=0.15)
        return self.region("article", html) if has_wrapper else html

    def passage(self, max_paragraph_words: int) -> str:
        html = self.main(self.one_of("h2", "h3"), 1, 8) if self.happens(0.2) else ""
        html += self.several(
            lambda: self.main(self.paragraph_tag, 1, max_paragraph_words), 1, 3
        )
        if self.happens(0.2):
            max_item_words = self.one_of(3, 8, 20)
            html += f"<ul>{self.several(lambda: self.main('li', 1, max_item_words), 2, 5)}</ul>"
        if self.happens(0.05):
            html += f"<table><tr>{self.several(lambda: self.main('td', 1, 4), 2, 6)}</tr></table>"
        if self.happens(0.1):
            html += self.main(self.one_of("blockquote", "pre", "figcaption"), 3, 40)
        if self.style != "bare":
            html += self.some(self.advert, self.sharing, self.sidebar, share=0.04)
        return f"<section>{html}</section>" if self.happens(0.1) else html

    def main(self, tag: str, min_words: int, max_words: int) -> str:
        words = self.text(min_words, max_words).split()
        if self.happens(0.02):
            words.append(self.one_of("All rights reserved.", "cookies", "newsletter"))
        self.main_blocks.append(" ".join(words))
        if len(words) < 9 and self.happens(0.06):
            return f'<{tag}><a href="#">{" ".join(words)}</a></{tag}>'
        if len(words) > 3 and self.happens(0.2):
            words[1] = f'<a href="#">{words[1]}</a>'
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def header(self) -> str:
        site_name = self.line(1, 4, self.one_of("h1", "div", "div"))
        return self.region(
            "header", site_name + self.some(lambda: self.line(3, 12), self.menu)
        )

    def menu(self) -> str:
        return self.region("menu", self.links(2))

    def notice(self) -> str:
        return self.region(
            "notice", self.line(5, 45, lead=self.one_of("We use cookies. ", ""))
        )

    def advert(self) -> str:
        ad_text = self.line(3, 30, lead=self.one_of("Sponsored: ", "", ""))
        return self.region(
            "advert", ad_text + self.some(lambda: self.link(4), share=0.3)
        )

    def sidebar(self) -> str:
        def build_widget() -> str:
            return self.some(
                lambda: self.line(1, 3, "h3"),
                lambda: self.line(5, 70),
                lambda: self.links(9),
            )

        return self.region("sidebar", self.several(build_widget, 1, 3))

    def sharing(self) -> str:
        title = self.some(lambda: self.line(1, 3, "h4"))
        return self.region("sharing", title + self.links(self.one_of(1, 9)))

    def comments(self) -> str:
        tag = (
            "article"
            if self.style == "semantic" and self.happens(0.3)
            else self.one_of("div", "li")
        )

        def build_comment() -> str:
            author = self.some(lambda: self.line(1, 5, "div"), share=0.8)
            return f"<{tag}>{author}{self.line(3, 90)}{self.some(lambda: self.link(1))}</{tag}>"

        title = self.one_of("", "<h3>Comments</h3>", self.line(1, 3, "h3"))
        return self.region("comments", title + self.several(build_comment, 1, 6))

    def form(self) -> str:
        return f"<form>{self.line(2, 20)}{self.line(1, 3, 'label')}<input><button>Send</button></form>"

    def footer(self) -> str:
        legal_text = self.line(2, 40, lead=self.one_of("&copy; ", "&copy; ", ""))
        return self.region("footer", self.some(lambda: self.links(3)) + legal_text)

    def region(self, kind: str, inner_html: str) -> str:
        tags, class_names = _REGIONS[kind]
        tag = self.chance.choice(tags.split()) if self.style == "semantic" else "div"
        use_class_name = self.style != "bare" and self.happens(
            0.93 if tag in ("div", "section") else 0.4
        )
        return f'<{tag} class="{self.chance.choice(class_names.split()) if use_class_name else "x"}">{inner_html}</{tag}>'

    def links(self, max_words: int) -> str:
        if self.happens(0.3):
            return " | ".join(
                self.link(max_words) for _ in range(self.chance.randint(2, 6))
            )
        return (
            f"<ul>{self.several(lambda: f'<li>{self.link(max_words)}</li>', 1, 6)}</ul>"
        )

    def link(self, max_words: int) -> str:
        return f'<a href="#">{self.text(1, max_words)}</a>'

    def line(
        self, min_words: int, max_words: int, tag: str | None = None, lead: str = ""
    ) -> str:
        tag = tag or self.one_of("p", "p", "div", "span")
        return f"<{tag}>{lead}{self.text(min_words, max_words)}</{tag}>"

    def text(self, min_words: int, max_words: int) -> str:
        words = self.chance.choices(
            _FILLER_WORDS, k=self.chance.randint(min_words, max_words)
        )
        return " ".join(words).capitalize() + (
            "." if self.happens(0.9 if max_words > 12 else 0.25) else ""
        )

    def several(self, factory, min_count: int, max_count: int) -> str:
        return "".join(
            factory() for _ in range(self.chance.randint(min_count, max_count))
        )

    def some(self, *factories, share: float = 0.5) -> str:
        return "".join(factory() for factory in factories if self.happens(share))

    def one_of(self, *options):
        return self.chance.choice(options)

    def happens(self, share: float) -> bool:
        return self.chance.random() < share
