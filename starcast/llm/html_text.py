"""Main text of web pages by two passes over their blocks.

A page is cut into blocks at its block-level tags.  The first pass adds up what
speaks for and against each block: its place (inside a menu, footer, form,
advert ... or inside the article), how much of it is link text, its length and
its share of stop words.  Some short blocks stay undecided.  The second pass
gives each of those the label of the nearest decided block, so that short lines
within an article stay and those among menus go.

A form, or an element with a name such as 'sidebar-left', may also wrap the whole
page.  Elements around the article, or around the prose of a page without one,
therefore say nothing against what they hold.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.text import whole

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<![^>]*>|<\?[^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:=\s*+(?:\"[^\"]*\"|'[^']*')|[^>])*+)>", re.S)
# Elements whose content is never text to read.
SILENT = ("script", "style", "noscript", "template", "iframe", "svg", "object", "canvas", "title", "textarea", "select")
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small"
                   " span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
OUTSIDE = frozenset("nav footer aside form menu dialog button header head".split())
ARTICLE = frozenset("article main".split())
# Words in the class, id or role of an element that holds no article text.
OUTSIDE_NAME = re.compile(
    r"(?:^|[\s_-])(?<!\bno[_-])(?<!\bhas[_-])(?<!\bwith[_-])(?<!\bwithout[_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|alert|popup|modal|newsletter|subscribe"
    r"|sidebar|side|nav|navbar|navigation|menu|breadcrumbs?|header|masthead|footer|comments?|replies|respond|disqus"
    r"|share|sharing|social|related|recommended|widget|login|search|pagination|pager|complementary|contentinfo)(?:$|[\s_-])", re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:$|[\s=])|display\s*:\s*none", re.I)
# Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be but by for from has have he in is it its not of on or that the they this to was were which with you"
    " au aux avec ce ces dans des du elle en est et il je la le les leur mais ne nous ou par pas pour que qui sa se ses son sur un une"
    " als auch auf aus bei das dem den der die ein eine er es für hat ich im ist mit nicht sich sie sind so um und von war wie zu"
    " al como con de del el ella era esta este ha las lo los más me mi muy no para pero por sin sobre su sus y ya".split())

MAX_LINK_SHARE = 0.5
SHORT = 70          # characters; shorter blocks are undecided
STOP_SHARE = 0.2    # of the words, from which a block reads like prose
# What speaks for a block (above 0) and against it.
IN_ARTICLE, OUTSIDE_ARTICLE, LINKS, PROSE, NO_PROSE = 3, -6, -3, 2, -2


class Block(NamedTuple):
    text: str
    in_links: int                # characters inside links
    listed: bool                 # several links, or part of a list
    article: bool                # inside <article> or <main>
    marks: tuple[tuple[bool, int], ...]   # the elements around it that suggest no article text: (may wrap a page, number)


def blocks(page: str) -> Iterator[Block]:
    """The blocks of a page, in order.

    Tags without their end, and ends without their start, are tolerated: an end
    tag closes the nearest open element of its name and all within it.
    """
    parts: list[str] = []
    in_links = at = n_links = 0
    stack: list[tuple[str, bool, tuple]] = []
    paragraph: tuple = ()  # the mark of a <p>, which the next block ends
    place = lambda: stack[-1][1:] if stack else (False, ())
    links = 0

    def close() -> Iterator[Block]:
        nonlocal parts, in_links, n_links, paragraph
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            article, marks = place()
            listed = n_links > 1 or any(name == "li" for name, *_ in stack)
            yield Block(text, in_links, listed, article, (*marks, *paragraph))
        parts, in_links, n_links, paragraph = [], 0, 0, ()

    while at < len(page):
        tag = TAG.search(page, at)
        text = page[at:tag.start() if tag else len(page)]
        parts.append(text)
        in_links += len(text.strip()) if links else 0
        if not tag:
            break
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        if name == "a":
            links = 0 if tag[1] else 1
            n_links += links
        if name == "br":
            parts.append(" ")
        elif name not in INLINE:
            yield from close()
        if tag[1]:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == name:
                    del stack[k:]
                    break
        elif name in SILENT:
            end = re.compile(rf"</{name}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID and name not in INLINE and not tag[3].endswith("/"):
            names = " ".join(a or b or c for a, b, c in NAMES.findall(tag[3]))
            if name == "p":
                if OUTSIDE_NAME.search(names) or HIDDEN.search(tag[3]):
                    paragraph = ((False, at),)
                continue
            article, marks = place()
            tagged = name in OUTSIDE and not (name == "header" and article) or bool(HIDDEN.search(tag[3]))
            if (tagged or OUTSIDE_NAME.search(names)) and name not in ("body", "html"):
                marks = (*marks, (not tagged or name == "form", at))
            stack.append((name, article or name in ARTICLE, marks))
    yield from close()


def is_linked(block: Block) -> bool:
    """Whether a block is mostly link text; inside an article a single link may be a sentence of it."""
    return block.in_links > MAX_LINK_SHARE * len(block.text) and (block.listed or not block.article)


def has_stop_words(text: str) -> bool:
    words = text.lower().split()
    return sum(word.strip(".,;:!?") in STOP_WORDS for word in words) >= STOP_SHARE * len(words)


def evidence(found: list[Block]) -> list[int]:
    """What the text of each block says by itself; 0 if it is too short to tell.

    Where no longer block has enough stop words, the page is in a language whose
    stop words aren't known, and length and links alone decide.
    """
    prose = [len(block.text) >= SHORT and not is_linked(block) and has_stop_words(block.text) for block in found]
    known = any(prose)
    return [(0 if len(block.text) < SHORT else NO_PROSE) + LINKS if is_linked(block)
            else 0 if len(block.text) < SHORT else PROSE if reads_well or not known else NO_PROSE
            for block, reads_well in zip(found, prose)]


def wrappers(found: list[Block], scores: list[int]) -> set[tuple[bool, int]]:
    """The marked elements around the page's article, or around its prose if it has none."""
    # Outside menus, footers and the like if possible, then with the fewest marks.
    held = [(sum(not wraps for wraps, _ in block.marks), not block.article, len(block.marks), k)
            for k, (block, score) in enumerate(zip(found, scores))
            if block.article and score >= NO_PROSE or score > 0 and all(wraps for wraps, _ in block.marks)]
    return set(found[min(held)[-1]].marks) if held else set()


def judge(found: list[Block]) -> list[bool | None]:
    """Whether each block is article text; None where nothing tips the scales."""
    scores = evidence(found)
    around = wrappers(found, scores)
    totals = [score + (OUTSIDE_ARTICLE if set(block.marks) - around else IN_ARTICLE if block.article else 0)
              for block, score in zip(found, scores)]
    return [total > 0 if total else None for total in totals]


def main_text(page: str) -> str:
    """The article's blocks in page order, joined by one space; '' if there are none."""
    found = list(blocks(page))
    labels = judge(found)
    far = len(found)
    # Distance to the nearest block of either label; a tie keeps the block, as
    # headings and last lines stand between the article and what surrounds it.
    near = {True: [far] * far, False: [far] * far}
    for label, distance in near.items():
        for order in (range(far), range(far - 1, -1, -1)):
            steps = far
            for k in order:
                steps = 0 if labels[k] is label else steps + 1
                distance[k] = min(distance[k], steps)
    return " ".join(text for (text, *_), yes, no in zip(found, near[True], near[False]) if yes < far and yes <= no)


def extract_text(pages: DataFrame, page: str = "html") -> DataFrame:
    """`pages` with the main text of column `page` in its place, as column text.

    Null and empty pages give an empty text.
    """
    rest = [c for c in pages.columns if c not in (page, "text")]
    schema = pages.select(*rest, whole(page).alias("text")).schema

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(body.as_py()) for body in batch.column("text")], pa.string())
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in rest], texts], [*rest, "text"])

    return pages.select(*rest, whole(page).alias("text")).mapInArrow(extract, schema)
