"""Extract the main text of web pages using tag-path ratios (Wu, Li, Hu and Wu, 2013).

Article paragraphs share a tag path from the root and contain long, punctuated text, while menus
and notices have other paths with little text or punctuation. Text blocks are scored by path:

1. Aggregate the text length, punctuation count and link text length of each root-to-leaf path.
2. Combine the totals and per-block ratios into one score, weighted by the path's tags and class
   names.
3. Smooth the scores over the tree and in document order, which boosts headings, lists and short
   paragraphs surrounded by content.
4. Keep the blocks of every path that scores at least a given fraction of the maximum score.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from musterkit.llm.html_blocks import LAYOUT_TAGS, TextBlock, Element, parse_blocks
from musterkit.llm.texts import sliced_udf, sanitize_text

THRESHOLD = 0.5

# Tags, and words in classes, ids and roles, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies copyright crumbs "
    "dialog disclaimer discussion foot footer gdpr header legal login masthead menu modal nav "
    "navbar navigation newsletter notice overlay pager pagination popular popup promo rail "
    "recommended related replies reply respond responses share sharing side sidebar signup "
    "social sponsor sponsored subscribe teaser teasers toolbar topbar trending widget".split()
)
# Words that indicate main content, and prefixes of classes that only describe an element's state.
CONTENT_WORDS = frozenset("article content entry main post story".split())
MODIFIER_WORDS = frozenset("category has is no tag with without".split())

NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
NUMBER_PATTERN = re.compile(r"\d+")
PUNCTUATION_PATTERN = re.compile(r"[.,;:!?…。，、；：！？،؟।]")

# Score multipliers for paths inside an article, inside a main element or content container, and
# inside the parent element of a headline.
ARTICLE_WEIGHT = 8.0
CONTENT_WEIGHT = 3.0
HEADLINE_WEIGHT = 4.0

# Decay factor applied to a score inherited from an enclosing region, once per nested container.
NESTING_DECAY = 0.7

# Gaussian kernel weights for neighbouring blocks, with a standard deviation of one block.
NEIGHBOUR_WEIGHTS = {offset: math.exp(-(offset**2) / 2) for offset in (-2, -1, 1, 2)}


@dataclass(eq=False)
class TagPath:
    """A tag path from the root, with statistics aggregated over the blocks that end on it.

    ``region`` is the path of the innermost container. ``n_records`` counts the containers on this
    path that hold multiple blocks, such as the entries in a list of comments or teasers.
    """

    tag: str
    parent: "TagPath | None"
    region: "TagPath | None" = None
    is_furniture: bool = False
    in_article: bool = False
    in_content: bool = False
    by_headline: bool = False
    n_records: int = 0
    n_blocks: int = 0
    n_chars: int = 0
    n_marks: int = 0
    n_link_chars: int = 0

    @property
    def plain_share(self) -> float:
        """The fraction of the text that is neither link text nor boilerplate."""
        if self.is_furniture or not self.n_chars:
            return 0.0
        return max(0.0, 1 - self.n_link_chars / self.n_chars)

    @property
    def region_share(self) -> float:
        """The fraction of the region score to inherit; zero for link lists and boilerplate."""
        is_headline = self.tag == "h1" and not self.is_furniture
        return 1.0 if is_headline else min(1.0, 2 * self.plain_share)

    @property
    def fused_score(self) -> float:
        """Text and punctuation score, using geometric means of per-block and per-record ratios."""
        normalizer = math.sqrt(max(1, self.n_blocks) * max(1, self.region.n_records))
        weight = ARTICLE_WEIGHT**self.in_article * CONTENT_WEIGHT**self.in_content
        weight *= HEADLINE_WEIGHT**self.by_headline
        text_ratio = self.n_chars / normalizer
        punctuation_ratio = self.n_marks / normalizer
        return (
            weight * self.plain_share**2 * text_ratio * math.log2(2 + punctuation_ratio)
        )


def extract_main_text(
    pages: DataFrame,
    html_col: str = "html",
    output: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add or replace the ``output`` column with the `main_text` of each page.

    Null, empty and boilerplate-only pages produce an empty string. Pages are parsed in full
    regardless of length or depth, and malformed markup is tolerated. Tied paths are all kept. Rows
    are processed independently, and none are dropped.
    """

    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [main_text(html, threshold) for html in batch.to_pylist()], pa.string()
            )

    return pages.withColumn(
        output, sliced_udf(extract, "string")(sanitize_text(html_col))
    )


def main_text(html: str, threshold: float = THRESHOLD) -> str:
    """Return the article's text in document order, with whitespace collapsed to single spaces."""
    elements, blocks = parse_blocks(html)
    texts = [" ".join("".join(block.pieces).split()) for block in blocks]
    for block, text in zip(blocks, texts, strict=True):
        # Nest link-only list items one level deeper to separate them from plain list items.
        if block.element.tag == "li" and block.n_link_chars >= len(text):
            block.element = Element("a", "", block.element)
            elements.append(block.element)
    element_paths = _build_tag_paths(elements, _SubtreeStats(elements, blocks, texts))
    paths = [element_paths[block.element] for block in blocks]
    for path, block, text in zip(paths, blocks, texts, strict=True):
        path.n_blocks += 1
        path.n_chars += len(text)
        path.n_marks += len(PUNCTUATION_PATTERN.findall(text))
        path.n_link_chars += block.n_link_chars

    scores = _smooth_along_page(
        paths, _smooth_over_tree(list(dict.fromkeys(element_paths.values())))
    )
    min_score = threshold * max(scores.values(), default=0)
    selected = [i for i, path in enumerate(paths) if 0 < scores[path] >= min_score]
    if selected and all(paths[i].tag != "h1" for i in selected):
        # Add the preceding headline: it is too short to score and often outside the article.
        headlines = [
            i
            for i in range(selected[0])
            if paths[i].tag == "h1" and paths[i].plain_share
        ]
        selected = headlines[-1:] + selected
    return " ".join(texts[i] for i in selected)


class _SubtreeStats:
    """Counts of characters, blocks and landmarks (``h1``, ``main``) in each element's subtree."""

    def __init__(
        self, elements: list[Element], blocks: list[TextBlock], texts: list[str]
    ):
        self.body = elements[0]
        self.n_chars = Counter()
        self.n_blocks = Counter()
        self.n_landmarks = Counter()
        self.with_headline = {
            element.parent for element in elements if element.tag == "h1"
        }
        for block, text in zip(blocks, texts, strict=True):
            self.n_chars[block.element] += len(text)
            self.n_blocks[block.element] += 1
        for element in reversed(elements):
            self.n_landmarks[element] += element.tag in ("main", "h1")
            for totals in (self.n_chars, self.n_blocks, self.n_landmarks):
                totals[element.parent] += totals[element]

    def page_share(self, element: Element) -> float:
        return self.n_chars[element] / max(1, self.n_chars[self.body])

    def is_page_part(self, element: Element) -> bool:
        """Return whether a ``div`` or ``td`` is a layout container rather than a paragraph."""
        if element.tag not in ("div", "td"):
            return False
        is_outer = element.tag == "td" or element.parent is self.body
        return self.n_blocks[element] > 1 or (
            is_outer and self.page_share(element) > 1 / 3
        )


def _build_tag_paths(
    elements: list[Element], stats: _SubtreeStats
) -> dict[Element, TagPath]:
    """Map each element to its path. Segments are keyed by tag and names, with digits removed."""
    root = TagPath("body", None)
    root.region, element_paths, paths_by_key = root, {stats.body: root}, {}
    for element in elements[1:]:
        # Unnamed layout containers can only be distinguished by their position.
        by_position = not element.names and stats.is_page_part(element)
        parent = element_paths[element.parent]
        key = (
            parent,
            element.tag,
            element if by_position else NUMBER_PATTERN.sub("", element.names),
        )
        if key not in paths_by_key:
            paths_by_key[key] = _extend_tag_path(parent, element, stats)
        element_paths[element] = paths_by_key[key]
        paths_by_key[key].n_records += (
            element.tag != "section" and stats.n_blocks[element] > 1
        )
    for path in paths_by_key.values():
        path.n_records = max(path.n_records, path.parent.n_records)
    return element_paths


def _extend_tag_path(
    parent: TagPath, element: Element, stats: _SubtreeStats
) -> TagPath:
    words = {element.tag} & CONTENT_WORDS
    for name in element.names.split():
        tokens = [token.lower() for token in NAME_WORD_PATTERN.findall(name)]
        if tokens and tokens[0] not in MODIFIER_WORDS:
            words.update(tokens)
    in_article = parent.in_article or element.tag == "article"
    content_hints = words & CONTENT_WORDS
    boilerplate_hints = words & BOILERPLATE_WORDS | {element.tag} & BOILERPLATE_TAGS
    if in_article or content_hints - {"main"} or parent.tag == "main":
        boilerplate_hints -= {"header"}
    # A wrapper around the headline and article is not boilerplate, unless a header, footer or nav.
    if stats.n_landmarks[element] and (
        content_hints or stats.page_share(element) > 1 / 2
    ):
        boilerplate_hints &= {"header", "footer", "nav"}

    path = TagPath(
        element.tag,
        parent,
        parent.region,
        is_furniture=parent.is_furniture or bool(boilerplate_hints),
        in_article=in_article,
        in_content=parent.in_content or bool(content_hints),
        by_headline=parent.by_headline or element in stats.with_headline,
    )
    # Treat an article as a single region, regardless of any nested containers.
    if (
        element.tag in LAYOUT_TAGS or stats.is_page_part(element)
    ) and not parent.in_article:
        path.region = path
    return path


def _smooth_over_tree(paths: list[TagPath]) -> dict[TagPath, float]:
    """Score each path from its region's maximum, or an enclosing region's decayed score."""
    region_scores = Counter()
    for path in paths:
        region_scores[path.region] = max(region_scores[path.region], path.fused_score)
    for path in paths[1:]:
        if path.region is path and path.parent.region is not paths[0]:
            region_scores[path] = max(
                region_scores[path], NESTING_DECAY * region_scores[path.parent.region]
            )
    return {path: region_scores[path.region] * path.region_share for path in paths}


def _smooth_along_page(
    paths: list[TagPath], scores: dict[TagPath, float]
) -> dict[TagPath, float]:
    """Raise a path's score to the mean of its neighbouring blocks when both sides score higher."""
    neighbour_means = Counter()
    side_weight = sum(NEIGHBOUR_WEIGHTS.values()) / 2
    for i, path in enumerate(paths):
        side_scores = [0.0, 0.0]
        for offset, weight in NEIGHBOUR_WEIGHTS.items():
            if 0 <= i + offset < len(paths):
                side_scores[offset > 0] += (
                    weight * scores[paths[i + offset]] / side_weight
                )
        neighbour_means[path] += min(side_scores) / path.n_blocks
    return {
        path: max(scores[path], mean * path.plain_share)
        for path, mean in neighbour_means.items()
    }
