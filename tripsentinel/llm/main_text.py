"""Main text of web pages by tag-path ratios.

Text under the same path of tags plays the same role on a page: the paragraphs
of an article share one path, the entries of a menu another. So text length,
links and punctuation are summed by path, not judged block by block, and a
one-word paragraph of a long article is kept while a long advert is not. The sums
are fused into one score for each path and smoothed over neighbouring paths, so
that headings and short lists stay with their paragraphs. The paths near the
best score are the content.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from math import sqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsentinel.sources.tables import read_table

#: A path is content if its score reaches this share of the page's best.
THRESHOLD = 0.3
#: What share of its best neighbour's score a path has at least.
SMOOTHING = 0.5
#: An element with this share of the page's text is no mere surroundings, whatever it is called.
MOST = 2 / 3
#: Elements nested deeper than this stand beside each other, as in browsers.
MAX_DEPTH = 512
#: What text counts in an element that the page itself calls its article.
ARTICLE_WEIGHT = 6

# Elements whose whole content is never text of the page.
_RAW = frozenset("script style template noscript textarea title iframe object svg math canvas audio video select".split())
# Elements that hold what surrounds an article.
_AROUND = frozenset("nav footer aside button dialog menu".split())
# Words in class, id or role that mark such parts.
_AROUND_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies footer header masthead menu modal nav navbar navigation newsletter notice notices popup promo promotion "
    "reactions related replies reply respond share sharing sidebar signup social sponsor sponsored subscribe toolbar "
    "widget complementary contentinfo search".split()
)
# Words before those that tell what a part has or lacks, not what it is.
_HAVING = frozenset("has have no not with without hide show".split())
_ARTICLE = frozenset(("article", "main"))
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that belong to the text of the element they stand in.
_PARTS = frozenset("ul ol li dl dt dd blockquote table thead tbody tfoot tr td th caption figure figcaption pre header hgroup p".split()) | _HEADINGS
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An opening tag that ends an open element of the same group within the same container.
_ENDS = {
    **dict.fromkeys("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split(), ("p",)),
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",),
}
_SCOPES = frozenset("article aside blockquote body button div dl fieldset figure footer form header main nav ol section table ul".split())

_TOKENS = re.compile(
    r"""<!--(?:.*?-->|.*)|<(/?)([A-Za-z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>|<[!?/][^>]*>|[^<]+|<""", re.S
)
_MARKS = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORDS = re.compile(r"[a-z]+")
_PUNCTUATION = re.compile(r"[.,;:!?…。，、！？；：]")


def _marks(attributes: str) -> tuple[list[str], list[list[str]]]:
    """Words of the class attribute, and of each name in class, id and role those that tell what the element is."""
    classes, telling = [], []
    for name, *values in _MARKS.findall(attributes):
        for value in "".join(values).lower().split():
            words = _WORDS.findall(value)
            classes += words if name.lower() == "class" else ()
            telling.append([word for before, word in zip(["", *words], words) if before not in _HAVING])
    return classes, telling


def _is_around(tag: str, in_article: bool) -> bool:
    return tag in _AROUND or (tag == "header" and not in_article)


def _seems_around(tag: str, marks: list[list[str]]) -> bool:
    if tag in ("html", "body", "main"):
        return False
    # An article's later words may be its topics.
    words = {word for name in marks for word in (name[:1] if tag == "article" else name)}
    return tag == "form" or not _AROUND_WORDS.isdisjoint(words)


def text_blocks(html: str) -> list[tuple[tuple[str, ...], str, int]]:
    """Blocks of text in page order: the path of block elements above each (tags
    with the words of their class), its text with single spaces, and how many of its characters are links.

    Unclosed elements end where HTML ends them. Text of scripts, styles, forms,
    menus and other parts around an article isn't listed. What only its names mark
    as such a part isn't one if it holds the page's longest article or, without an
    article elsewhere, most of its text.
    """
    blocks, path, parts = [], [], []
    linked = links = 0
    at = 0
    skipped = 0
    # Text without links: of each element that seems to be surroundings, and of each article with the numbers of those around it.
    held: list[int] = []
    within: list[int | None] = []  # the article around each of the former
    articles: list[tuple[list[int], list[int]]] = []
    free = 0

    def innermost() -> int | None:
        return next((article for *_, article, _ in reversed(path) if article is not None), None)

    def close_block() -> None:
        nonlocal linked, free
        text = " ".join(unescape("".join(parts)).split())
        if text and not skipped:
            inside = [seeming for _, _, seeming, _, _ in path if seeming is not None]
            blocks.append((tuple(marked for *_, marked in path), text, linked, inside))
            length = max(0, len(text) - 2 * linked)
            article = innermost()
            free += length * (not inside)
            for seeming in inside:
                held[seeming] += length
            if article is not None:
                articles[article][0][0] += length
        parts.clear()
        linked = 0

    def pop() -> None:
        nonlocal skipped
        skipped -= path.pop()[1]

    while at < len(html):
        token = _TOKENS.match(html, at)
        at = token.end()
        tag = (token[2] or "").lower()
        if not tag:
            if html[token.start()] != "<" or len(token[0]) == 1:
                parts.append(token[0])
                linked += len(token[0]) * (links > 0)
            continue
        if tag in _RAW and not token[1]:
            raw_end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, at)
            at = raw_end.end() if raw_end else len(html)
            continue
        if tag == "head":  # it holds no text, and its end is often left out
            continue
        if tag in _INLINE:
            if tag == "br":
                parts.append(" ")
            elif tag == "a":
                links = 0 if token[1] else 1
            continue
        close_block()
        links = 0
        names = [name for name, *_ in path]
        if token[1]:
            if tag in names:
                while path[-1][0] != tag:
                    pop()
                pop()
            continue
        for ended in _ENDS.get(tag, ()):
            for depth in range(len(names) - 1, -1, -1):
                if names[depth] == ended:
                    while len(path) > depth:
                        pop()
                    names = names[:depth]
                    break
                if names[depth] in _SCOPES:
                    break
        if tag not in _VOID:
            classes, marks = _marks(token[3])
            around = _is_around(tag, not _ARTICLE.isdisjoint(names))
            seeming = article = None
            if _seems_around(tag, marks):
                seeming = len(held)
                held.append(0)
                within.append(innermost())
            elif tag in _ARTICLE:
                article = len(articles)
                articles.append(([0], [outer for _, _, outer, _, _ in path if outer is not None]))
            if len(path) == MAX_DEPTH:
                pop()
            path.append((tag, around, seeming, article, ".".join([tag, *classes])))
            skipped += around
    close_block()
    most = max(1, MOST * sum(max(0, len(text) - 2 * linked) for _, text, linked, _ in blocks))
    best = max(range(len(articles)), key=lambda article: articles[article][0][0], default=None)
    longest, outer = (articles[best][0][0], articles[best][1]) if articles else (0, [])
    real = {
        seeming
        for seeming, length in enumerate(held)
        if not (length >= most and (not longest or within[seeming] == best or seeming in outer))
        and not (seeming in outer and longest > free)
    }
    return [(path, text, linked) for path, text, linked, inside in blocks if real.isdisjoint(inside)]


def _tag(name: str) -> str:
    return name.split(".")[0]


def _element(path: tuple[str, ...]) -> tuple[str, ...]:
    """The element whose text a path belongs to: lists, tables, quotes and headings are parts of it."""
    while path and _tag(path[-1]) in _PARTS:
        path = path[:-1]
    return path


def content_paths(blocks: list[tuple[tuple[str, ...], str, int]]) -> set[tuple[str, ...]]:
    """Paths whose fused text, link and punctuation figures mark them as content.

    Neighbours of a path are those of the same element, of the elements directly
    in it, and within an article of the one around it. The body holds everything
    and so is nobody's neighbour. Paths of links other than headings have none.
    """
    sums: dict[tuple, list[int]] = defaultdict(lambda: [0, 0, 0, 0])
    for path, text, linked in blocks:
        own = sums[path]
        own[0] += max(0, len(text) - 2 * linked)
        own[1] += len(_PUNCTUATION.findall(text))
        own[2] += linked
        own[3] += len(text)

    scores, best_of, best_in = {}, defaultdict(float), defaultdict(float)
    for path, (length, marks, _, _) in sums.items():
        scores[path] = sqrt(length * (1 + marks)) * (1 if _ARTICLE.isdisjoint(map(_tag, path)) else ARTICLE_WEIGHT)
        element = _element(path)
        best_of[element] = max(best_of[element], scores[path])
        if element and _tag((element[:-1] or ("body",))[-1]) not in ("body", "html"):
            best_in[element[:-1]] = max(best_in[element[:-1]], scores[path])
    smooth = {}
    for path, (_, _, linked, length) in sums.items():
        element, near = _element(path), 0.0
        if 2 * linked <= length or _tag(path[-1]) in _HEADINGS:
            near = max(best_of[element], best_in[element])
            if "article" in map(_tag, element[:-1]):
                near = max(near, best_of[element[:-1]])
        smooth[path] = max(scores[path], SMOOTHING * near)
    best = max(smooth.values(), default=0)
    return {path for path, score in smooth.items() if score >= THRESHOLD * best}


def extract_text(html: str | None) -> str:
    """The main text of a page: its content blocks in page order, joined by an
    empty line. Null, empty and text-free pages give an empty text."""
    blocks = text_blocks(html or "")
    kept = content_paths(blocks)
    return "\n\n".join(text for path, text, _ in blocks if path in kept)


def main_text(html: Column) -> Column:
    """Main text of a column of HTML pages, never null."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(map(extract_text, pages.to_pylist()), pa.string())

    return extract(html)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text and its length in code points for every page of the corpus."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))
