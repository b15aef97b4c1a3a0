"""Extract the main text of web pages as the best-scoring contiguous region.

A page is a sequence of words and tags. Words score positive and tags negative, by weights
counted on pages that mark their article themselves; one linear scan finds the contiguous
region with the highest sum. Menus, adverts, forms, scripts, reader comments and the like are
left out wherever they stand.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import read_table

LABELLED_PAGES = 2_000

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""",
    re.DOTALL,
)
RAW_TEXT = {"script", "style", "textarea", "title", "xmp", "noframes"}
LEFT_OUT = {
    "head", "nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "template",
    "noscript", "iframe", "object", "svg", "canvas", "audio", "video",
}
VOID = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source",
    "track", "wbr",
}
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "center", "dd", "details", "dialog", "div",
    "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5",
    "h6", "header", "hr", "html", "li", "main", "nav", "ol", "p", "pre", "section", "summary",
    "table", "tbody", "tfoot", "thead", "tr", "ul",
}
SPACES = {"br", "td", "th", "option"}
ENDED_BY_BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "dt", "dd", "li"}

# Names in class, id and role that mark parts around an article.
PART_NAMES = re.compile(
    r"""\b(?:class|id|role|aria-label)\s*=\s*["']?[^"'>]*?(?<![a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?\w*"""
    r"""|consent|gdpr|notices?|alert|alertdialog|popup|modal|overlay|sidebar\w*|side-?bar|side|complementary|menu\w*|nav\w*"""
    r"""|breadcrumbs?|pagination|pager|comments?(?:list)?|disqus\w*|respond|replies|shar(?:e|ing)\w*|social\w*|related"""
    r"""|recommend\w*|newsletter|subscri\w*|signup|login|search|footer|masthead|topbar|toolbar|widget\w*|copyright"""
    r"""|contentinfo|site-?header|page-?header|header)(?![a-z])""",
    re.IGNORECASE,
)
# Inside an article only whole names count, since ids and longer names there often repeat its
# headings ("related-work", "side-effects"); boxes with notices are the author's own text.
ARTICLE_PARTS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored", "promo", "promotion",
    "banner", "cookie", "cookies", "consent", "gdpr", "popup", "modal", "overlay", "sidebar", "side-bar",
    "complementary", "menu", "menubar", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs", "pagination",
    "pager", "comment", "comments", "commentlist", "disqus", "respond", "replies", "share", "sharing", "social",
    "related", "recommended", "recommendations", "newsletter", "subscribe", "subscription", "signup", "login",
    "search", "footer", "topbar", "toolbar", "widget", "copyright", "contentinfo", "alertdialog",
}
ARTICLE_PART_IDS = {"comments", "disqus_thread", "respond"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
HIDDEN = re.compile(r"""(?:\s|^)hidden(?:[\s=/]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.IGNORECASE)


@dataclass(slots=True)
class Token:
    """A tag (``name``) or a stretch of text (``text``) of a page."""

    name: str
    text: str
    left_out: bool
    in_article: bool
    in_link: bool


def _names_article_part(attributes: str) -> bool:
    """Whether a whole class, role or id marks an element inside an article as not its text."""
    for match in ATTRIBUTE.finditer(attributes):
        known = {"class": ARTICLE_PARTS, "role": ARTICLE_PARTS, "id": ARTICLE_PART_IDS}.get(match[1].lower())
        if known and not known.isdisjoint((match[2] or match[3] or match[4] or "").lower().split()):
            return True
    return False


def _is_part(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element opens a part that is never article text."""
    if name in LEFT_OUT or name == "header" and not in_article:
        return True
    if not attributes or name in ("html", "body", "article", "main"):
        return False
    if HIDDEN.search(attributes):
        return True
    if name in HEADINGS:
        return False
    return _names_article_part(attributes) if in_article else bool(PART_NAMES.search(attributes))


def tokens(page: str) -> Iterator[Token]:
    """Tags and texts in page order. Left-out parts end with the tag that closes them, or,
    for elements without one, with the next block."""
    at, article, link = 0, 0, 0
    part, depth = "", 0  # the left-out element now open, and how many of its name are open
    while at < len(page):
        match = MARKUP.search(page, at)
        start = match.start() if match else len(page)
        if start > at:
            yield Token("", page[at:start], bool(part), article > 0, link > 0)
        if not match:
            return
        at = match.end()
        name = (match[2] or match[5] or "").lower()
        if not name:
            continue
        closing, attributes = match[1] or match[4], match[3] or match[6] or ""
        if closing:
            if name == part:
                depth -= 1
                part = part if depth else ""
            article -= name in ("article", "main") and article > 0
            link = 0 if name == "a" else link
        else:
            if part in ENDED_BY_BLOCKS and name in BLOCKS:
                part, depth = "", 0
            if part:
                depth += name == part
            elif name not in VOID and _is_part(name, attributes, article > 0):
                part, depth = name, 1
            article += name in ("article", "main")
            link = 1 if name == "a" else link
        yield Token(name, "", bool(part), article > 0, link > 0)
        if not closing and name in RAW_TEXT:
            end = re.compile(rf"</{name}(?=[\s/>])", re.IGNORECASE).search(page, at)
            at = end.start() if end else len(page)


def features(page: list[Token]) -> Iterator[tuple[str, int]]:
    """What each token counts as, and how often: its words, or its tag name.

    Words outside the article of a page that marks one differ from words of other pages."""
    marked = any(token.in_article for token in page)
    for token in page:
        if token.name:
            yield token.name, 1
        elif token.in_link:
            yield "link word", len(token.text.split())
        else:
            yield "outer word" if marked and not token.in_article else "word", len(token.text.split())


def count_features(page: str) -> tuple[Counter, Counter]:
    """Features inside and outside the article that the page marks, left-out parts aside."""
    inside: Counter = Counter()
    outside: Counter = Counter()
    page_tokens = list(tokens(page))
    for token, (feature, times) in zip(page_tokens, features(page_tokens), strict=True):
        if not token.left_out:
            (inside if token.in_article else outside)[feature] += times
    return inside, outside


_COUNTS = "feature string, inside long, outside long"


def fit_weights(pages: DataFrame, labelled_pages: int = LABELLED_PAGES) -> dict[str, float]:
    """Weight per feature: the log odds of standing inside the article, from at most
    ``labelled_pages`` pages that mark it with ``<article>`` or ``<main>``.

    Words keep a positive weight (words of links and outside a marked article a negative one)
    and tags a negative one, so that counts from few or odd pages cannot turn the search
    around. Without labelled pages only these defaults remain.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside: Counter = Counter()
        outside: Counter = Counter()
        for batch in batches:
            for page in batch.column(0).to_pylist():
                within, without = count_features(page)
                inside.update(within)
                outside.update(without)
        names = sorted({*inside, *outside})
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), *(pa.array([c[n] for n in names], pa.int64()) for c in (inside, outside))],
            names=["feature", "inside", "outside"],
        )

    labelled = pages.filter(F.col("html").rlike("(?i)<(article|main)[ >]")).select("html").limit(labelled_pages)
    known = set(BLOCKS | SPACES | VOID | LEFT_OUT | {"a", "b", "i", "em", "strong", "span", "word", "link word", "outer word"})
    counted = (
        labelled.mapInArrow(count, _COUNTS)
        .filter(F.col("feature").isin(*known))
        .groupBy("feature")
        .agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
        .collect()
    )
    weights = {"word": 1.0, "link word": -0.5, "outer word": -1.0}
    for feature, inside, outside in counted:
        odds = math.log((inside + 1) / (outside + 1))
        if feature == "word":
            weights[feature] = min(max(odds, 0.5), 2.0)
        elif feature == "outer word":
            weights[feature] = min(max(odds, -2.0), -0.5)
        elif feature == "link word":
            weights[feature] = min(max(odds, -1.0), 0.5)
        else:
            weights[feature] = min(max(odds / 4, -1.0), -0.05)
    return weights


def best_region(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous run with the highest positive sum; (0, 0) if none."""
    best, region, total, start = 0.0, (0, 0), 0.0, 0
    for at, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, at
        total += score
        if total > best:
            best, region = total, (start, at + 1)
    return region


def main_text(page: str, weights: dict[str, float], default: float = -0.3) -> str:
    """Text of the best region, one paragraph per block, blank lines between them."""
    page_tokens = list(tokens(page))
    scores = [
        0.0 if token.left_out else times * weights.get(feature, default)
        for token, (feature, times) in zip(page_tokens, features(page_tokens), strict=True)
    ]
    start, end = best_region(scores)
    blocks: list[list[str]] = [[]]
    for token in page_tokens[start:end]:
        if token.name in BLOCKS:
            blocks.append([])
        elif token.name in SPACES:
            blocks[-1].append(" ")
        elif not token.name and not token.left_out:
            blocks[-1].append(html.unescape(token.text))
    paragraphs = (" ".join("".join(block).split()) for block in blocks)
    return "\n\n".join(p for p in paragraphs if p)


def extract_text(pages: DataFrame, weights: dict[str, float], column: str = "text") -> DataFrame:
    """Add ``column`` with the main text of ``html``; empty for null or empty pages and for
    pages without any. Broken markup is read as far as it goes. Other columns are kept."""
    @F.arrow_udf("string")
    def extract(documents: pa.Array) -> pa.Array:
        return pa.array([main_text(d.as_py() or "", weights) for d in documents], pa.string())

    return pages.withColumn(column, extract.asNondeterministic()("html"))


def run_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages, fit_weights(pages)).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars")
    )
