"""The main text of web pages.

A page is flattened to text blocks, in order, which end at every block-level tag. A decision
tree tells main text from the rest by each block's words and link density, those of its
neighbours, and where the markup says the block stands. It is learned from ``LABELLED_BLOCKS``.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from spendlens.session import table_path


class Block(NamedTuple):
    text: str
    words: int
    link_density: float
    in_article: bool
    in_chrome: bool


# Features of a block: inside a part that markup names as navigation, advert and the like;
# inside <article> or <main>; its words and link density, the previous block's, the next
# block's. The last number is 1 for main text. Examples follow common page layouts.
LABELLED_BLOCKS = [
    # articles: headings, long and very short paragraphs, paragraphs and lists of links
    (0, 1, 8, 0.0, 12, 0.0, 90, 0.0, 1),
    (0, 1, 90, 0.0, 8, 0.0, 45, 0.0, 1),
    (0, 1, 1, 0.0, 90, 0.0, 60, 0.0, 1),
    (0, 1, 1, 0.0, 14, 0.0, 0, 0.0, 1),
    (0, 1, 2, 0.0, 1, 0.0, 1, 0.0, 1),
    (0, 1, 2, 0.0, 3, 1.0, 3, 1.0, 1),
    (0, 1, 45, 0.3, 2, 0.0, 9, 0.0, 1),
    (0, 1, 6, 1.0, 40, 0.0, 50, 0.1, 1),
    (0, 1, 3, 1.0, 4, 1.0, 2, 1.0, 1),
    (0, 1, 2, 1.0, 3, 1.0, 2, 1.0, 1),
    (0, 1, 12, 0.9, 3, 1.0, 8, 0.0, 1),
    (0, 1, 5, 0.0, 1, 1.0, 2, 0.0, 1),
    (0, 1, 30, 0.0, 45, 0.1, 11, 0.2, 1),
    (0, 1, 1, 0.0, 6, 1.0, 12, 0.0, 1),
    # menus, adverts, notices, sidebars, footers, forms and comments, in and around articles
    (1, 0, 1, 1.0, 1, 1.0, 1, 1.0, 0),
    (1, 0, 2, 1.0, 0, 0.0, 2, 1.0, 0),
    (1, 0, 14, 0.0, 1, 1.0, 8, 0.0, 0),
    (1, 0, 9, 0.0, 12, 0.0, 70, 0.0, 0),
    (1, 0, 70, 0.0, 20, 0.0, 5, 0.0, 0),
    (1, 0, 35, 0.1, 80, 0.0, 25, 0.0, 0),
    (1, 0, 11, 0.2, 60, 0.0, 0, 0.0, 0),
    (1, 1, 25, 0.0, 80, 0.0, 30, 0.0, 0),
    (1, 1, 60, 0.0, 90, 0.0, 3, 1.0, 0),
    (1, 1, 90, 0.0, 8, 0.0, 45, 0.0, 0),
    (1, 1, 8, 0.0, 12, 0.0, 90, 0.0, 0),
    (1, 1, 3, 1.0, 50, 0.0, 70, 0.0, 0),
    # pages without <article>: running text and its headings
    (0, 0, 80, 0.0, 7, 0.0, 60, 0.0, 1),
    (0, 0, 35, 0.1, 80, 0.0, 25, 0.0, 1),
    (0, 0, 25, 0.0, 35, 0.1, 3, 1.0, 1),
    (0, 0, 7, 0.0, 2, 1.0, 80, 0.0, 1),
    (0, 0, 4, 0.0, 60, 0.0, 75, 0.0, 1),
    (0, 0, 18, 0.0, 30, 0.0, 40, 0.0, 1),
    # pages without <article>: very short paragraphs, first, last or alone
    (0, 0, 2, 0.0, 0, 0.0, 0, 0.0, 1),
    (0, 0, 2, 0.0, 0, 0.0, 48, 0.0, 1),
    (0, 0, 2, 0.0, 1, 1.0, 48, 0.0, 1),
    (0, 0, 1, 0.0, 48, 0.0, 48, 0.0, 1),
    (0, 0, 1, 0.0, 2, 0.0, 0, 0.0, 1),
    (0, 0, 2, 0.0, 1, 0.0, 1, 0.0, 1),
    # pages without <article>: link lists, labels and legal lines
    (0, 0, 3, 1.0, 4, 1.0, 2, 1.0, 0),
    (0, 0, 12, 0.9, 3, 1.0, 3, 1.0, 0),
    (0, 0, 2, 1.0, 2, 1.0, 70, 0.0, 0),
    (0, 0, 7, 1.0, 60, 0.0, 48, 0.0, 0),
    (0, 0, 2, 0.0, 3, 1.0, 3, 1.0, 0),
    (0, 0, 5, 0.0, 2, 1.0, 2, 0.0, 0),
    (0, 0, 8, 0.4, 40, 0.0, 0, 0.0, 0),
    (0, 0, 20, 0.8, 60, 0.0, 4, 1.0, 0),
]

_UNSEEN = "script|style|template|noscript|title|textarea|select|svg|iframe|object"
# Ends at the next tag at the latest, so that tags which are never closed take no second look.
_ATTRIBUTES = r"(?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+"
_TOKENS = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|({_UNSEEN})(?=[\s/>]){_ATTRIBUTES}>(?:(?<=/>)|.*?(?:</\1\s*>|\Z))"
    rf"|(/?)([a-z][^\s/<>]*)({_ATTRIBUTES})>|[/!?a-z][^<>]*>)",
    re.IGNORECASE | re.DOTALL,
)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ARTICLE = frozenset(["article", "main"])
_CHROME = frozenset("nav aside footer button menu dialog head".split())
# Whole names in class, id or role of parts around the main text. Longer names that only hold
# one of these words, such as with-sidebar or tag-social, tell about a page's layout or topic.
_CHROME_NAMES = re.compile(
    r"(?<![^\s\"'/])(?:class|id|role)\s*=\s*(?:[\"'](?:[^\"']*\s)?)?"
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|contentinfo|cookies?|consent"
    r"|footer|masthead|menu|nav\w*|newsletter|notice|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*"
    r"|subscribe|toolbar|widget|(?:ad|cookie|consent|newsletter|promo)-(?:banner|box|notice|popup|signup)"
    r"|comments?-(?:area|form|list|section)|(?:related|share|sharing|social)-(?:articles|buttons|icons|links|posts)"
    r"|(?:main|site)-(?:footer|menu|nav\w*))(?![^\s\"'])",
    re.IGNORECASE,
)


class _Mark:
    """An element that its class, id or role, or being a form, marks as no part of the main text.

    An article inside it shows that it wraps the page instead. Then neither its mark nor those
    around it hold any longer.
    """

    def __init__(self, outer: _Mark | None) -> None:
        self.outer = outer
        self.holds = True


def page_blocks(html: str) -> list[Block]:
    """The visible text blocks of a page, in order; unclosed and stray tags are tolerated."""
    blocks: list[tuple[Block, _Mark | None]] = []
    pieces: list[str] = []
    open_tags: list[tuple[str, bool, bool, _Mark | None]] = []
    still_open: Counter[str] = Counter()
    linked = 0
    in_link = article = chrome = article_seen = False
    mark: _Mark | None = None

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            words = text.count(" ") + 1
            blocks.append((Block(text, words, min(1.0, linked / words), article, chrome), mark))
        pieces.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        pieces.append(text)
        if in_link:
            linked += len(text.split())

    end = 0
    for token in _TOKENS.finditer(html):
        if token.start() > end:
            add(html[end : token.start()])
        end = token.end()
        name = token[3]
        if name is None:
            if token[1]:
                close()
            continue
        name = name.lower()
        if name == "a":
            in_link = not token[2]
        if name in _INLINE:
            continue
        close()
        if name in _VOID:
            continue
        if not token[2]:
            open_tags.append((name, article, chrome, mark))
            still_open[name] += 1
            article = article or name in _ARTICLE
            chrome = chrome or name in _CHROME or (name == "header" and not article)
            if name in _ARTICLE:
                # after an article of its own, a page may hold comments and teasers marked up as articles
                around = None if chrome or article_seen else mark
                while around and around.holds:
                    around.holds = False
                    around = around.outer
                article_seen = article_seen or (name == "article" and not chrome)
            elif name == "form" or (token[4] and name not in ("html", "body") and _CHROME_NAMES.search(token[4])):
                mark = _Mark(mark)
        elif still_open[name]:
            while True:
                opened, article, chrome, mark = open_tags.pop()
                still_open[opened] -= 1
                if opened == name:
                    break
    if end < len(html):
        add(html[end:])
    close()
    return [block._replace(in_chrome=True) if around and around.holds else block for block, around in blocks]


def _features(blocks: list[Block]) -> list[tuple[float, ...]]:
    sizes = [(0, 0.0), *[(b.words, b.link_density) for b in blocks], (0, 0.0)]
    return [
        (block.in_chrome, block.in_article, *sizes[i + 1], *sizes[i], *sizes[i + 2]) for i, block in enumerate(blocks)
    ]


def grow_tree(rows: np.ndarray, labels: np.ndarray) -> tuple | bool:
    """A decision tree: (feature, threshold, tree if at most that, tree if more), or a label.

    Splits halve the mean Gini impurity the most, the first such feature winning ties.
    """
    if labels.all() or not labels.any():
        return bool(labels[0])
    best = (np.inf,)
    for feature, column in enumerate(rows.T):
        values = np.unique(column)
        for threshold in (values[1:] + values[:-1]) / 2:
            left = column <= threshold
            impurity = sum(part.sum() * (1 - part.mean()) for part in (labels[left], labels[~left]))
            best = min(best, (round(float(impurity), 9), feature, float(threshold)))
    if len(best) == 1:
        return bool(labels.mean() > 0.5)
    _, feature, threshold = best
    left = rows[:, feature] <= threshold
    return feature, threshold, grow_tree(rows[left], labels[left]), grow_tree(rows[~left], labels[~left])


@lru_cache(maxsize=1)
def block_tree() -> tuple | bool:
    """The tree learned from ``LABELLED_BLOCKS``."""
    table = np.array(LABELLED_BLOCKS, dtype=float)
    return grow_tree(table[:, :-1], table[:, -1])


def is_main_text(tree: tuple | bool, features: tuple[float, ...]) -> bool:
    while not isinstance(tree, bool):
        feature, threshold, low, high = tree
        tree = low if features[feature] <= threshold else high
    return tree


def main_text(html: str | None) -> str:
    """The main text of one page, its blocks joined by a space; empty if it has none."""
    blocks = page_blocks(html or "")
    return " ".join(
        block.text
        for block, features in zip(blocks, _features(blocks), strict=True)
        if is_main_text(block_tree(), features)
    )


@F.arrow_udf(StringType())
def _main_texts(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(page.as_py()) for page in pages], pa.string())


def extract_text(html: Column) -> Column:
    """The main text of each page; a null or empty page, or one without main text, gives ''."""
    return _main_texts(html)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every row of ``pages``."""
    pages = spark.read.parquet(table_path(folder, "pages"))
    texts = pages.select("page_id", "url", extract_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
