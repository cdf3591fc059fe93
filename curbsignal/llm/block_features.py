"""Features for the block labeller: each block's ancestors, text and transition from the previous block."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from typing import NamedTuple

from curbsignal.llm.crf import SequenceStep
from curbsignal.llm.html_blocks import HEADING_TAGS, Block, Element

# Tags, and tokens in class names, ids and roles, that commonly indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"\b(ads?|adv|advert\w*|ad(box|slot|unit|sense)|alert\w*|\w*banner|breadcrumbs?|comment(list|s\w*)?"
    r"|complementary|consent\w*|contentinfo|cookie\w*|copyright|cta|dialog|disclaimer|discussion|foot"
    r"|\w*footer|gdpr|legal|login|masthead|\w*menu\w*|modal|\w*nav|navbar|navigation|newsletter|notices?"
    r"|pager|pagination|popular|popup|promo\w*|rail|recommend\w*|related|repl(y|ies)|respon(d|ses)|search"
    r"|share|sharing|side|\w*sidebar|signup|social|sponsor\w*|subscribe|tags|teasers?|toolbar|topbar"
    r"|trending|widgets?)\b"
)
_HEADER_NAME_PATTERN = re.compile(r"\b(header|head|hdr|top bar)\b|^top$")
_ARTICLE_NAME_PATTERN = re.compile(r"\b(article\w*|entry|post|story)\b")
_CONTENT_NAME_PATTERN = re.compile(r"\b(content|main)\b")
_MODIFIER_NAME_PATTERN = re.compile(r"\b(has|no|with|without) \w+")
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Patterns for site notices, and for comment section headings in English, German, French and Spanish.
_NOTICE_PATTERN = re.compile(
    "©|advertisement|all rights reserved|cookies|newsletter|privacy policy|sponsored"
)
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(?i)(\w+ )?(comments?|replies|kommentare|commentaires|comentarios)[ \d():]*"
)

_STRUCTURE_TAGS = _BOILERPLATE_TAGS | frozenset(
    "article blockquote dl figure main ol pre section table ul".split()
)
_CONTAINER_TAGS = _BOILERPLATE_TAGS | frozenset(
    "article body div html main section".split()
)
_PROSE_TAGS = frozenset("blockquote li ol p pre ul".split())

_CORE_PROSE_RATIO = 0.7
_LONG_BLOCK_CHARS = 80


class _ElementContext(NamedTuple):
    """Structural context derived from an element and its ancestors."""

    tags: frozenset[str] = frozenset()
    aside: str = "no"
    article: str = "no"


def extract_block_features(
    elements: list[Element], blocks: list[Block]
) -> list[SequenceStep]:
    """Return one ``SequenceStep`` per block, in time linear in page size regardless of nesting depth."""
    contexts = _build_contexts(elements, blocks)
    core_distances = _distances_from_core(elements, blocks, contexts)
    content_indices = [
        i for i, block in enumerate(blocks) if contexts[block.element].aside == "no"
    ]
    article_markers = {contexts[blocks[i].element].article for i in content_indices}
    page_marker = next(
        (kind for kind in ("tag", "name") if kind in article_markers), "no"
    )
    h1_index = next((i for i in content_indices if blocks[i].element.tag == "h1"), None)
    heading_candidates = (
        i
        for i, block in enumerate(blocks)
        if _COMMENTS_HEADING_PATTERN.fullmatch(block.text)
    )
    comments_start = next(
        (i for i in heading_candidates if blocks[i].element.tag in HEADING_TAGS),
        len(blocks),
    )
    buckets = _container_prose_buckets(elements, blocks)
    in_scope = _flag_headline_scope(elements, blocks, contexts)

    steps, previous = [], None
    for i, (text, link_chars, element) in enumerate(blocks):
        context, tag = contexts[element], (
            "h" if element.tag in HEADING_TAGS - {"h1"} else element.tag
        )
        zone = (
            "aside"
            if context.aside != "no"
            else f"core+{min(core_distances[element], 2)}"
        )
        length_bucket = min(len(text).bit_length(), 9)
        link_bucket = -(-3 * link_chars // len(text))
        features = [
            "bias",
            f"aside={context.aside}",
            f"{zone} article={context.article} page={page_marker}",
            f"{zone} tag={tag}",
            f"{zone} links={link_bucket}",
            f"{zone} box={buckets[i]}",
            f"{zone} titled={in_scope.get(element)}",
            f"aside={context.aside} box={buckets[i]} links={link_bucket}",
            f"{zone} headline={'none' if h1_index is None else (i > h1_index) - (i < h1_index)}",
            f"{zone} comments={i >= comments_start}",
            f"length={length_bucket}",
            f"sentence={text[-1] in '.!?。'}",
            f"{zone} notice={length_bucket < 9 and bool(_NOTICE_PATTERN.search(text.lower()))}",
            *(f"under={name}" for name in sorted(context.tags)),
        ]
        steps.append(
            SequenceStep(features, _transition_type(previous, element, contexts))
        )
        previous = element
    return steps


def _transition_type(
    previous: Element | None, element: Element, contexts: dict[Element, _ElementContext]
) -> str:
    if previous is None:
        return "start"
    if contexts[previous][1:] != contexts[element][1:]:
        return "other region"
    return (
        "sibling"
        if {previous, previous.parent} & {element, element.parent}
        else "same region"
    )


def _subtree_sums(
    elements: list[Element],
    blocks: list[Block],
    value_fn: Callable[[Block], int] = lambda block: 1,
) -> Counter[Element]:
    sums = Counter()
    for block in blocks:
        sums[block.element] += value_fn(block)
    for element in reversed(elements):
        sums[element.parent] += sums[element]
    return sums


def _prose_length(block: Block) -> int:
    return len(block.text) - block.link_chars


def _count_headlines_and_paragraphs(
    elements: list[Element], blocks: list[Block]
) -> tuple[Counter, Counter]:
    headlines = [block for block in blocks if block.element.tag == "h1"]
    paragraphs = [
        block
        for block in blocks
        if block.element.tag != "h1" and _prose_length(block) > _LONG_BLOCK_CHARS
    ]
    return _subtree_sums(elements, headlines), _subtree_sums(elements, paragraphs)


def _build_contexts(
    elements: list[Element], blocks: list[Block]
) -> dict[Element, _ElementContext]:
    prose_chars = _subtree_sums(elements, blocks, _prose_length)
    h1_counts, paragraph_counts = _count_headlines_and_paragraphs(elements, blocks)
    contexts = {None: _ElementContext()}
    for element in elements:
        is_large = (
            paragraph_counts[element] > 1
            or 2 * prose_chars[element] > prose_chars[None]
        )
        contexts[element] = _derive_context(
            contexts[element.parent], element, h1_counts[element] > 0 and is_large
        )
    return contexts


def _derive_context(
    parent_context: _ElementContext, element: Element, contains_article: bool
) -> _ElementContext:
    """Derive an element's context from its parent's.

    Some sites wrap the whole page in a form or a class like "sidebar-left", so these do not count as
    boilerplate when they contain the article.
    """
    (tags, aside, article), tag = parent_context, element.tag
    names = (
        " ".join(_NAME_TOKEN_PATTERN.findall(element.names)).lower()
        if tag not in ("html", "body")
        else ""
    )
    names = _MODIFIER_NAME_PATTERN.sub("", names)
    if aside == "no":
        if (
            tag in _BOILERPLATE_TAGS - {"form", "header"}
            or tag == "form"
            and not contains_article
        ):
            aside = "tag"
        elif _BOILERPLATE_NAME_PATTERN.search(names) and not contains_article:
            aside = "name"
        elif (
            tag == "header" or _HEADER_NAME_PATTERN.search(names)
        ) and not _ARTICLE_NAME_PATTERN.search(names):
            aside = "header" if article == "no" else aside
    if tag in ("article", "main"):
        article = "tag"
    elif article == "no" and (
        _ARTICLE_NAME_PATTERN.search(names) or _CONTENT_NAME_PATTERN.search(names)
    ):
        article = "name"
    return _ElementContext(
        tags | {tag} if tag in _STRUCTURE_TAGS else tags, aside, article
    )


def _is_plain_div(element: Element) -> bool:
    return element.tag == "div" and not element.names


def _continues_parent_text(element: Element, text_elements: set[Element]) -> bool:
    """Return whether an element continues its parent's text, as happens with unclosed ``div`` paragraphs."""
    return all(
        node in text_elements and _is_plain_div(node)
        for node in (element, element.parent)
    )


def _container_prose_buckets(elements: list[Element], blocks: list[Block]) -> list[int]:
    """Return, for each block, the share of the page's prose directly in its container, bucketed from 0 to 4.

    Lists, blockquotes and plain single-block ``div`` elements count towards their enclosing container.
    """
    block_counts = _subtree_sums(elements, blocks)
    containers = {}
    prose_chars = Counter()
    text_elements = {block.element for block in blocks}
    for node in elements:
        is_paragraph = (
            _is_plain_div(node)
            and block_counts[node] == 1
            or _continues_parent_text(node, text_elements)
        )
        containers[node] = (
            node
            if node.tag in _CONTAINER_TAGS and not is_paragraph
            else containers[node.parent]
        )
    for block in blocks:
        prose_chars[containers[block.element]] += _prose_length(block)
    total = prose_chars.total() or 1
    return [
        (15 * prose_chars[containers[block.element]] // total).bit_length()
        for block in blocks
    ]


def _flag_headline_scope(
    elements: list[Element],
    blocks: list[Block],
    contexts: dict[Element, _ElementContext],
) -> dict[Element, bool]:
    """Flag whether each element is in the smallest subtree with both a headline and a paragraph, if one exists."""
    content_blocks = [
        block for block in blocks if contexts[block.element].aside == "no"
    ]
    h1_counts, paragraph_counts = _count_headlines_and_paragraphs(
        elements, content_blocks
    )
    candidates = [
        element
        for element in reversed(elements)
        if h1_counts[element] and paragraph_counts[element]
    ]
    if not candidates:
        return {}
    scope = min(candidates, key=paragraph_counts.get)
    in_scope = {None: False}
    for element in elements:
        in_scope[element] = element is scope or in_scope[element.parent]
    return in_scope


def _distances_from_core(
    elements: list[Element],
    blocks: list[Block],
    contexts: dict[Element, _ElementContext],
) -> dict[Element, int]:
    """Return how many levels above the core each element branches off, or 0 for elements inside it.

    The core is the deepest element that contains multiple blocks and most of the page's prose. Prose in
    boilerplate is heavily down-weighted.
    """

    def weighted_prose_length(block: Block) -> int:
        return _prose_length(block) * (
            100 if contexts[block.element].aside == "no" else 1
        )

    weights = _subtree_sums(elements, blocks, weighted_prose_length)
    sizes = _subtree_sums(elements, blocks)
    path = [
        node
        for node in elements
        if weights[node] >= _CORE_PROSE_RATIO * weights[None] > 0 and sizes[node] > 1
    ]
    text_elements = {block.element for block in blocks}
    path = [
        node
        for node in path
        if node.tag not in _PROSE_TAGS
        and not _continues_parent_text(node, text_elements)
    ]
    level_by_size = {
        size: level for level, size in enumerate(sorted({sizes[node] for node in path}))
    }
    levels = {None: 0} | {node: level_by_size[sizes[node]] for node in path}
    for element in elements:
        levels.setdefault(element, levels[element.parent])
    return levels
