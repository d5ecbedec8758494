"""Main text of web pages by two passes of block rules.

A page is cut into blocks.  The first pass looks at each block alone: one that
is mostly link text is left out, and a long one is main text in any language.
The second pass gives the short ones the label of their nearest decided
neighbour (of two equally near ones, main text wins); on a page without long
blocks, all of them are main text.  Where the page marks its article, only
blocks in there count, and all are kept but lists of links.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from .batches import map_texts

#: Comments and elements whose content isn't read as part of the page, removed first.  Without an end tag, they reach to
#: the page's end, as in browsers; an empty title or style may be written as one tag, as in images.
HIDDEN = re.compile(r"<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:title|style)(?:\s[^>]*)?/>"
                    r"|<(script|style|title|noscript|template|textarea|iframe)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*(?:>|\Z)|\Z)", re.I | re.S)
#: A tag with its name and attributes, whose quoted values may hold a ``>``, or a declaration.
TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""")
HREF, ANCHOR = (re.compile(rf"(?<![\w-])(?:{name})\s*=", re.I) for name in ("href", "name|id"))
#: Elements without readable text, left out only if they have an end tag.
PICTURES = {"svg", "object"}
#: Elements around the main text.
AROUND = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu"}
#: Words that mark an element as not part of the main text, if its class, id or role has a name made of them and words for layout.
MARKS = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
         "cookie", "cookies", "disqus", "footer", "menu", "nav", "navbar", "navigation", "newsletter", "popup",
         "promo", "promotion", "related", "share", "sharing", "sidebar", "social", "sponsored", "subscribe"}
COMMENTS = {"comment", "comments", "disqus"}
LAYOUT = {"area", "articles", "bar", "block", "bottom", "box", "buttons", "container", "content", "form", "global", "google", "icons", "inner", "items",
          "left", "links", "list", "main", "outer", "page", "panel", "post", "posts", "primary", "right", "secondary", "section", "signup", "site", "slot",
          "stories", "text", "top", "unit", "widget", "wrap", "wrapper"}
NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
HEADING = re.compile(r"\s*<(h[1-6])(?=[\s>])[^>]*>(.*?)</\1", re.I | re.S)
ARTICLE = {"article", "main"}
#: Elements that begin and end a block; other tags are part of the running text.
BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt",
          "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "li",
          "main", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "tfoot", "thead", "tr", "ul"}
SPACES = {"br", "td", "th"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Up to two letters of scripts that put no spaces between words (Thai to Khmer, Chinese, Japanese); they count as a word.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]{1,2}")
#: Words of a long block, share of link text in a block of links, and the same in a whole list that is a menu.
LONG, LINKED, MENU = 15, 0.5, 0.8


class Block(NamedTuple):
    text: str
    linked: int  # characters of link text
    inside: bool  # in the article
    listed: int  # the tag that begins the innermost list around it, or -1
    heading: bool = False


def read_marks(page: str, tag: re.Match) -> set[str]:
    """Words in the element's names that say that it isn't part of the main text.

    Headings and the ids that sections take from their headings speak of the topic, so they don't count.
    """
    found, element = set(), tag[2].lower()
    if element in HEADINGS or element in ("html", "body"):
        return found
    for kind, *values in NAMES.findall(tag[3]):
        for name in "".join(values).lower().split():
            words = set(re.findall(r"[^\W\d_]+", name))
            if words.isdisjoint(MARKS) or not words <= MARKS | LAYOUT:
                continue
            if kind.lower() == "id" and words <= MARKS - COMMENTS:
                heading = HEADING.match(page, tag.end())
                if element not in BLOCKS or heading and words <= set(re.findall(r"[^\W\d_]+", heading[2].lower())):
                    continue
            found |= words & MARKS
    return found


def has_free_article(tags: list[re.Match], closed: dict[int, int], marks: dict[int, set[str]]) -> bool:
    """Whether an article lies outside of all elements around the main text; a form can be around all of it."""
    skip = -1
    for i in marks:
        name = tags[i][2].lower()
        if i > skip and (marks[i] or name == "header" or name in AROUND and name != "form"):
            skip = closed.get(i, skip)
        elif i > skip and name in ARTICLE:
            return True
    return False


def find_links(tags: list[re.Match], closed: dict[int, int], borders: list[int]) -> bytearray:
    """Whether the text before each tag belongs to a link.

    A link without an end tag stops at the next block or link; a mere anchor isn't one.
    """
    linked, stop = bytearray(len(tags) + 1), -1
    for i, tag in enumerate(tags):
        linked[i] = i <= stop
        if (tag[2] or "").lower() == "a":
            stop = closed.get(i, borders[bisect_right(borders, i)]) if not tag[1] and (HREF.search(tag[3]) or not ANCHOR.search(tag[3])) else -1
    return linked


def count_unlinked(page: str, tags: list[re.Match], closed: dict[int, int], marks: dict[int, set[str]], links: bytearray) -> list[int]:
    """Characters outside of links and of elements around the main text, up to each tag and to the page's end."""
    counts, total, skip, at = [], 0, -1, 0
    for i, tag in enumerate(tags):
        if i > skip and not links[i]:
            total += len(page[at:tag.start()].strip())
        counts.append(total)
        at, name = tag.end(), (tag[2] or "").lower()
        if i > skip and i in marks and (name in PICTURES or name in AROUND and name != "form" or COMMENTS & marks[i]):
            skip = closed.get(i, skip)
    return [*counts, total + len(page[at:].strip())]


def read_blocks(page: str, framed: bool = False) -> list[Block]:
    """The page's blocks in order, without what lies in elements around the main text.

    If ``framed`` is set, such elements stay where they hold an article.  That is tried if nothing is left without them.
    """
    page = HIDDEN.sub(" ", page)
    tags = list(TAG.finditer(page))
    closed, stack, opened = {}, [], Counter()  # where each element that has its own end tag ends; open elements and how many of each name
    for i, tag in enumerate(tags):
        name = (tag[2] or "").lower()
        if name and not tag[1] and name not in EMPTY and not (name == "svg" and tag[3].endswith("/")):
            stack.append((name, i))
            opened[name] += 1
        elif tag[1] and opened[name]:
            while (top := stack.pop())[0] != name:
                opened[top[0]] -= 1
            opened[name] -= 1
            closed[top[1]] = i
    marks = {i: read_marks(page, tag) for i, tag in enumerate(tags) if tag[2] and not tag[1] and tag[2].lower() not in EMPTY}
    articles = [i for i in marks if tags[i][2].lower() in ARTICLE and not marks[i]]
    free = has_free_article(tags, closed, marks)
    borders = [*(i for i, tag in enumerate(tags) if (tag[2] or "").lower() in BLOCKS), len(tags)]  # tags between blocks
    unlinked = None  # counted when first needed
    blocks, parts, linked = [], [], 0
    links, heading = find_links(tags, closed, borders), False
    article, lists, skip = [], [], -1  # open articles and lists; the tag up to which everything is left out
    at = 0
    for i, tag in enumerate([*tags, None]):
        if i > skip:
            piece = unescape(page[at:tag.start() if tag else len(page)])
            parts.append(piece)
            linked += len(piece) * links[i]
        at = tag.end() if tag else at
        name = (tag[2] or "").lower() if tag else "body"
        inside, listed = bool(article), lists[-1].start if lists else -1
        article, lists = ([part for part in around if part.stop > i] for around in (article, lists))
        if name in BLOCKS and i >= skip:
            if text := " ".join("".join(parts).split()):
                blocks.append(Block(text, linked, inside, listed, heading))
            parts, linked, heading = [], 0, name in HEADINGS and not tag[1]
        if i < skip or not tag:
            continue
        if name in SPACES:
            parts.append(" ")
        elif name and not tag[1] and name not in EMPTY:
            if name in PICTURES:
                skip = closed.get(i, skip)
                continue
            border = borders[bisect_right(borders, i)]
            end = closed.get(i, border)  # without an end tag, it reaches to the next block
            around = name in AROUND or name == "header" and not article or marks[i]
            if around and (framed or name == "form") and bisect_left(articles, i) < bisect_left(articles, end):
                around = False
            elif around and (article or not free) and (name == "form" or marks[i] and name not in AROUND and COMMENTS.isdisjoint(marks[i])):
                # A form or marked element around most of the text is the page's frame.
                unlinked = unlinked or count_unlinked(page, tags, closed, marks, links)
                low, high = (article[0].start, article[0].stop) if article else (0, len(tags))
                last = closed.get(i, len(tags) if name == "form" else end)
                around = name != "form" and border >= last or 2 * (unlinked[last] - unlinked[i]) <= unlinked[high] - unlinked[low]
            if around:
                skip = end
            elif name in ARTICLE:
                article.append(range(i, closed.get(i, len(tags))))
            elif name in ("ul", "ol") and i in closed:
                lists.append(range(i, closed[i]))
    if not blocks and articles and not free and not framed:
        return read_blocks(page, framed=True)
    return blocks


def find_menus(blocks: list[Block]) -> set[int]:
    """The lists that hold hardly anything but links."""
    plain = Counter()
    for block in blocks:
        plain[block.listed] += MENU * len(block.text) - block.linked
    return {listed for listed, rest in plain.items() if listed >= 0 and rest < 0}


def judge(block: Block, menus: set[int]) -> bool | None:
    """Whether a block is main text, judged without its neighbours; None if that can't be told."""
    if block.linked > LINKED * len(block.text) and (not block.inside or block.listed in menus):
        return None if block.heading and block.listed not in menus else False
    if block.inside:
        return True
    return len(block.text.split()) >= LONG or len(UNSPACED.findall(block.text)) >= LONG or None


def main_text(page: str | None) -> str:
    """Main text of a whole page, one line for each block; empty if there is none."""
    blocks = read_blocks(page or "")
    if any(block.inside for block in blocks):
        blocks = [block for block in blocks if block.inside]
    menus = find_menus(blocks)
    labels = [judge(block, menus) for block in blocks]
    if True not in labels:
        return "\n".join(block.text for block, label in zip(blocks, labels) if label is None)
    decided = [i for i, label in enumerate(labels) if label is not None]
    before, kept = 0, []
    for i, block in enumerate(blocks):
        while before + 1 < len(decided) and decided[before + 1] <= i:
            before += 1
        around = decided[before:before + 2]
        nearest = min(abs(j - i) for j in around)
        if any(labels[j] for j in around if abs(j - i) == nearest):
            kept.append(block.text)
    return "\n".join(kept)


def extract_text(df: DataFrame, html: str = "html", name: str = "text") -> DataFrame:
    """``df`` with the main text of each whole page in ``name``, in place of the page.

    Null and empty pages, and pages without main text, give an empty string.
    A column already called ``name`` is replaced.
    """
    return map_texts(df, html, {name: StringType()}, lambda: lambda pages: [pa.array(map(main_text, pages), pa.string())])
