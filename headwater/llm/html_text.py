"""Main text of web pages by shallow features of their text blocks.

A page is read as a flat list of text blocks. Each has its word count and link density, those of
the blocks before and after it, and the kind of page region it lies in. A decision tree, trained on
a small labelled table, tells article text from the rest.

Element names such as ``aside`` and plain class names such as ``sidebar`` tell a region. Names that only
mention one, such as ``ad-free`` or ``widget-content``, may be those of a wrapper around the whole
article: they count only if the elements that bear them hold a small part of the text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
# Elements whose content is never page text.
HIDDEN_TAGS = frozenset(
    "audio button canvas head iframe math noscript object option script select style svg template textarea title video".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# All that a head may hold. Anything else begins the body, as the end tag of a head may be left out.
HEAD_TAGS = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
RAW_TAGS = frozenset(("script", "style", "textarea", "title"))
ASIDE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Words in class, id and role that name a region beside the article.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer form login menu modal nav navbar navigation newsletter notice pagination "
    "popup promo promoted related replies search share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget".split()
)
COMMENT_NAMES = frozenset("comment comments disqus replies".split())
# With these words, names such as related-posts still say no more than what an element is.
PART_NAMES = frozenset("area articles bar box button links list panel posts section slot unit".split())
# First and last words of layout classes such as has-sidebar and comments-open, which tell what a page
# has, not what an element is.
LAYOUT_WORDS = frozenset("has no with without".split())
LAYOUT_STATES = frozenset("closed disabled enabled free open".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Names of elements that hold more than this share of the text are those of wrappers.
WRAPPER_SHARE = 2 / 3
# Elements that end when another of their group begins, and those that keep an outer one open.
SIBLINGS = {
    name: (frozenset(group.split()), frozenset(limits.split()))
    for group, limits in (
        ("p", ""), ("li", "ul ol menu"), ("dt dd", "dl"), ("td th", "tr table"), ("tr", "table"), ("option", "select")
    )
    for name in group.split()
}
OUTSIDE, ARTICLE, ASIDE = 0, 1, 2
# Beside the article by a class or id alone. Such names are often those of a wrapper around it.
NAMED_ASIDE, NAMED_COMMENTS = 3, 4

# Quotation marks enclose a value only directly after an equals sign.
_TAG = re.compile(r"""<(/?)([A-Za-z][^\s/>]*+)((?:[^=>]++|=\s*+(?:"[^"]*"|'[^']*')?)*+)>""")
_ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    text: str
    words: int
    link_density: float
    region: int


#: Labelled blocks: words and link density of a block, of the one before and of the one after it,
#: its region (0 outside, 1 article, 2 beside the article), and whether it is main text.
LABELLED_BLOCKS = np.array(
    [
        # words, links, before, links, after, links, region, main
        (9, 0.0, 1, 1.0, 60, 0.0, 1, 1),
        (60, 0.0, 9, 0.0, 85, 0.1, 1, 1),
        (85, 0.1, 60, 0.0, 4, 0.0, 1, 1),
        (4, 0.0, 85, 0.1, 40, 0.0, 1, 1),
        (1, 0.0, 40, 0.0, 30, 0.0, 1, 1),
        (30, 0.0, 4, 0.0, 12, 0.0, 1, 1),
        (12, 0.4, 30, 0.0, 6, 0.0, 1, 1),
        (3, 1.0, 30, 0.0, 45, 0.0, 1, 1),
        (2, 0.0, 1, 1.0, 1, 1.0, 1, 1),
        (5, 0.0, 0, 0.0, 0, 0.0, 1, 1),
        (1, 0.0, 0, 0.0, 2, 0.0, 1, 1),
        (3, 0.0, 1, 0.0, 7, 0.0, 1, 1),
        (7, 0.0, 3, 0.0, 3, 0.3, 1, 1),
        (3, 0.3, 7, 0.0, 6, 0.0, 1, 1),
        (2, 0.0, 6, 0.0, 8, 0.0, 1, 1),
        (40, 0.0, 3, 1.0, 2, 1.0, 1, 1),
        (200, 0.0, 150, 0.0, 90, 0.0, 1, 1),
        (20, 0.0, 35, 0.0, 2, 1.0, 1, 1),
        (11, 0.0, 20, 0.0, 3, 1.0, 1, 1),
        (6, 0.0, 50, 0.0, 1, 1.0, 1, 1),
        (3, 0.0, 12, 0.0, 5, 1.0, 1, 1),
        (28, 0.2, 9, 0.0, 4, 0.8, 1, 1),
        (2, 0.0, 14, 0.0, 0, 0.0, 1, 1),
        (3, 0.0, 50, 0.0, 0, 0.0, 1, 1),
        (1, 0.0, 0, 0.0, 0, 0.0, 1, 1),
        (4, 0.0, 6, 0.0, 0, 0.0, 1, 1),
        (4, 0.0, 1, 1.0, 60, 0.0, 1, 1),
        (3, 0.0, 2, 1.0, 45, 0.0, 1, 1),
        (5, 0.0, 1, 1.0, 0, 0.0, 1, 1),
        (25, 0.0, 40, 0.0, 2, 1.0, 0, 1),
        (15, 0.0, 25, 0.0, 1, 1.0, 0, 1),
        (2, 1.0, 1, 1.0, 2, 1.0, 1, 0),
        (4, 1.0, 2, 1.0, 3, 1.0, 1, 0),
        (6, 0.9, 5, 1.0, 4, 1.0, 1, 0),
        (1, 1.0, 0, 0.0, 1, 1.0, 2, 0),
        (2, 1.0, 1, 1.0, 1, 1.0, 2, 0),
        (8, 0.0, 2, 1.0, 9, 0.0, 2, 0),
        (25, 0.0, 2, 0.0, 40, 0.0, 2, 0),
        (70, 0.0, 30, 0.0, 45, 0.0, 2, 0),
        (45, 0.1, 70, 0.0, 3, 1.0, 2, 0),
        (120, 0.0, 45, 0.0, 80, 0.0, 2, 0),
        (7, 0.0, 90, 0.0, 0, 0.0, 2, 0),
        (1, 0.0, 0, 0.0, 1, 1.0, 2, 0),
        (3, 0.0, 0, 0.0, 2, 1.0, 2, 0),
        (5, 0.0, 60, 0.0, 70, 0.0, 2, 0),
        (9, 0.0, 80, 0.0, 20, 0.0, 2, 0),
        (11, 0.0, 1, 1.0, 6, 0.0, 2, 0),
        (16, 0.0, 4, 1.0, 50, 0.0, 2, 0),
        (30, 0.0, 25, 0.0, 35, 0.0, 2, 0),
        (38, 0.0, 15, 0.0, 4, 0.0, 2, 0),
        (50, 0.1, 65, 0.0, 75, 0.0, 2, 0),
        (90, 0.0, 85, 0.0, 60, 0.1, 2, 0),
        (150, 0.0, 110, 0.0, 95, 0.0, 2, 0),
        (22, 0.3, 6, 0.0, 10, 0.0, 2, 0),
        (14, 0.2, 50, 0.0, 0, 0.0, 2, 0),
        (55, 0.0, 7, 0.0, 65, 0.0, 0, 1),
        (65, 0.1, 55, 0.0, 30, 0.0, 0, 1),
        (30, 0.0, 65, 0.1, 18, 0.0, 0, 1),
        (18, 0.0, 30, 0.0, 40, 0.0, 0, 1),
        (12, 0.0, 2, 1.0, 50, 0.0, 0, 1),
        (7, 0.0, 2, 1.0, 55, 0.0, 0, 1),
        (5, 0.0, 40, 0.0, 35, 0.0, 0, 1),
        (16, 0.1, 0, 0.0, 0, 0.0, 0, 1),
        (3, 0.0, 2, 1.0, 1, 1.0, 0, 0),
        (4, 0.0, 3, 1.0, 2, 0.5, 0, 0),
        (2, 1.0, 1, 1.0, 60, 0.0, 0, 0),
        (6, 0.8, 4, 1.0, 5, 1.0, 0, 0),
        (20, 0.9, 30, 0.0, 3, 1.0, 0, 0),
        (35, 0.7, 5, 0.0, 12, 0.8, 0, 0),
        (5, 0.0, 6, 1.0, 4, 1.0, 0, 0),
        (3, 0.0, 50, 0.0, 0, 0.0, 0, 0),
    ],
    dtype=np.float64,
)


def fit_tree(table: np.ndarray = LABELLED_BLOCKS, depth: int = 6) -> tuple | float:
    """A decision tree by Gini impurity: ``(feature, limit, below, above)`` or the share of main text."""
    labels = table[:, -1]
    share = float(labels.mean())
    best = (len(labels) * share * (1 - share), None, None)
    for feature in range(table.shape[1] - 1):
        values = np.unique(table[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            sides = labels[table[:, feature] < limit], labels[table[:, feature] >= limit]
            impurity = sum(len(s) * s.mean() * (1 - s.mean()) for s in sides)
            if impurity < best[0] - 1e-9:
                best = (impurity, feature, float(limit))
    if depth == 0 or best[1] is None:
        return share
    below = table[:, best[1]] < best[2]
    return best[1], best[2], fit_tree(table[below], depth - 1), fit_tree(table[~below], depth - 1)


def _attributes(source: str) -> dict[str, str]:
    """The attributes of a tag by lower-case name. The first of a repeated name counts."""
    found: dict[str, str] = {}
    for name, *values in _ATTRIBUTE.findall(source):
        found.setdefault(name.lower(), "".join(values))
    return found


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or "display:none" in "".join(attributes.get("style", "").lower().split())


def _names(tag: str, attributes: dict[str, str]) -> tuple[set[str], frozenset[str]]:
    """Words by which an element's class or id says what it is, and names that only mention such a word."""
    plain: set[str] = set()
    mentions = set()
    # The ids of headings and sections are mostly anchors made of their titles.
    own_id = "" if tag in HEADINGS else attributes.get("id", "")
    for value in (*attributes.get("class", "").split(), own_id):
        words = [w.lower() for w in _WORD.findall(value)]
        told = ASIDE_NAMES.intersection(words)
        if not told or words[0] in LAYOUT_WORDS or words[-1] in LAYOUT_STATES:
            continue
        if told | PART_NAMES >= set(words):
            plain |= told
        elif not (tag == "section" and value == own_id):
            mentions.add(value)
    return plain, frozenset(mentions)


class _Place(NamedTuple):
    """Where the reader is: the region, whether text is hidden, and the telling names of open elements."""

    region: int
    hidden: bool
    mentions: frozenset[frozenset[str]]


def _inside(place: _Place, tag: str, attributes: dict[str, str], in_article: bool) -> _Place:
    """The place that an element opens.

    ``main`` and ``article`` end a region that only a class or id set. An ``article`` among comments
    is a comment, and one inside another article is a teaser or a comment.
    """
    outer = place.region
    free = tag in ("html", "body", "main", "article")
    if tag in HIDDEN_TAGS or (attributes and not free and _is_hidden(attributes)):
        return place._replace(hidden=True)
    if outer == ASIDE:
        return place
    if tag == "main" or (tag == "article" and outer != NAMED_COMMENTS):
        return place._replace(region=ARTICLE, mentions=place.mentions if in_article else frozenset())
    # A header inside the article holds its title.
    if tag in ASIDE_TAGS and not (tag == "header" and outer == ARTICLE):
        return place._replace(region=ASIDE)
    if free or not attributes:
        return place
    if ASIDE_NAMES.intersection(w.lower() for w in _WORD.findall(attributes.get("role", ""))):
        return place._replace(region=ASIDE)
    plain, mentions = _names(tag, attributes)
    if plain:
        if in_article:
            return place._replace(region=ASIDE)
        comments = plain & COMMENT_NAMES or outer == NAMED_COMMENTS
        return place._replace(region=NAMED_COMMENTS if comments else NAMED_ASIDE)
    return place._replace(mentions=place.mentions | {mentions}) if mentions else place


def _settled(blocks: list[tuple[Block, frozenset[frozenset[str]]]]) -> list[Block]:
    """The blocks with their final regions, once it is known how much text the elements of each name hold."""
    main = ARTICLE if any(block.region == ARTICLE for block, _ in blocks) else OUTSIDE
    total, held = 0.0, Counter()
    for block, mentions in blocks:
        if block.region == main:
            unlinked = block.words * (1 - block.link_density)
            total += unlinked
            for name in frozenset().union(*mentions):
                held[name] += unlinked
    wrappers = {name for name, words in held.items() if words > WRAPPER_SHARE * total}
    beside = lambda block, mentions: mentions and (block.region != main or any(not m & wrappers for m in mentions))
    return [b._replace(region=ASIDE) if beside(b, mentions) else b for b, mentions in blocks]


def text_blocks(html: str | None) -> list[Block]:
    """The text blocks of a page in order, without empty ones. Broken markup is read as far as it goes."""
    html = html or ""
    blocks: list[tuple[Block, frozenset[frozenset[str]]]] = []
    pieces: list[str] = []
    linked: list[str] = []
    opened: list[tuple[str, _Place]] = []
    # How many elements of each name are in ``opened``, so that stray end tags cost no search.
    depth: Counter[str] = Counter()
    place, in_link, at = _Place(OUTSIDE, False, frozenset()), False, 0

    def close_block() -> None:
        words = unescape("".join(pieces)).split()
        if words:
            density = len(unescape(" ".join(linked)).split()) / len(words)
            block = Block(" ".join(words), len(words), min(density, 1.0), min(place.region, ASIDE))
            blocks.append((block, place.mentions))
        pieces.clear()
        linked.clear()

    def move(new: _Place) -> None:
        nonlocal place
        if (new.region, new.mentions) != (place.region, place.mentions):
            close_block()
        place = new

    def take(text: str) -> None:
        if opened and opened[-1][0] == "head" and text.strip():
            leave("head")
        if text and not place.hidden:
            pieces.append(text)
            if in_link:
                linked.append(text)

    def leave(name: str) -> None:
        """Close the innermost open ``name`` and all that is open inside it."""
        while depth[name]:
            last, outer = opened.pop()
            depth[last] -= 1
            move(outer)
            if last == name:
                break

    def end_sibling(name: str) -> None:
        """Close the element that ends where ``name`` begins, as its end tag may be left out."""
        group, limits = SIBLINGS[name]
        if any(depth[other] for other in group):
            for last, _ in reversed(opened):
                if last in group:
                    leave(last)
                if last in group or last in limits or not limits:
                    break

    while at < len(html):
        start = html.find("<", at)
        if start < 0:
            take(html[at:])
            break
        take(html[at:start])
        if html.startswith("<!--", start):
            end = html.find("-->", start + 4)
            at = len(html) if end < 0 else end + 3
            continue
        tag = _TAG.match(html, start)
        if not tag:
            if html.startswith(("<!", "<?", "</"), start) or html[start + 1 : start + 2].isalpha():
                end = html.find(">", start)
                at = len(html) if end < 0 else end + 1
            else:
                take("<")
                at = start + 1
            continue
        at = tag.end()
        closing, name = tag[1], tag[2].lower()
        if not closing and (name == "body" or (name not in HEAD_TAGS and opened and opened[-1][0] == "head")):
            leave("head")
        if name in BLOCK_TAGS:
            close_block()
        elif name in ("br", "td", "th"):
            take(" ")
        if name == "a":
            in_link = not closing
        if closing:
            leave(name)
        elif name not in VOID_TAGS and not tag[3].endswith("/"):
            if name in SIBLINGS:
                end_sibling(name)
            attributes = _attributes(tag[3]) if "=" in tag[3] or "hidden" in tag[3].lower() else {}
            # Names in program text are those of its own parts, such as comments.
            inner = place if depth["pre"] else _inside(place, name, attributes, depth["article"] > 0)
            if name in BLOCK_TAGS or name in SIBLINGS or inner != place:
                opened.append((name, place))
                depth[name] += 1
                move(inner)
            elif depth[name]:
                # Its end tag must not close an outer element of the same name.
                opened.append((name, place))
                depth[name] += 1
            if name in RAW_TAGS:
                end = re.compile(f"</{name}", re.IGNORECASE).search(html, at)
                at = end.start() if end else len(html)
    close_block()
    return _settled(blocks)


def main_text(html: str | None, tree: tuple | float) -> str:
    """The blocks of main text, one per line. Empty for a null page and for one without such blocks."""
    blocks = text_blocks(html)
    sides = [(0, 0.0), *[(b.words, b.link_density) for b in blocks], (0, 0.0)]
    kept = []
    for k, block in enumerate(blocks):
        features = (*sides[k + 1], *sides[k], *sides[k + 2], block.region)
        node = tree
        while isinstance(node, tuple):
            node = node[2] if features[node[0]] < node[1] else node[3]
        if node >= 0.5:
            kept.append(block.text)
    return "\n".join(kept)


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``key, url, text, n_chars`` of every row; ``n_chars`` counts code points.

    One row per input row, repeated rows and null keys included. Null and empty pages have an empty text.
    """
    tree = fit_tree()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), tree) for page in batch.column(2)]
            columns = [batch.column(0), batch.column(1), pa.array(texts, pa.string())]
            yield pa.record_batch(columns, ["key", "url", "text"])

    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(html).alias("html"))
    found = rows.mapInArrow(extract, f"key {dict(rows.dtypes)['key']}, url string, text string")
    return found.select(F.col("key").alias(key), F.col("url").alias(url), "text", F.char_length("text").cast("long").alias("n_chars"))
