"""Main text of web pages as the best-scoring run of words and tags.

A page is read as a sequence of text blocks and the tags between them. Words
score by the elements and classes around them: high in ``article`` or ``main``,
low in whatever stands beside the main text on other pages. One linear scan finds
the contiguous region with the highest sum. On pages without ``article`` and
``main`` this also cuts off menus that are mere lists of links. The region then
takes in the rest of the element that holds it, so that an advert in an article
does not cut off what follows. Blocks whose own words score negative, such as
that advert, are left out.

All scores are log-odds learned from pages that mark their main text; without
them no text is found. A list of names that usually mark adverts, menus and the
like serves the learning only: it labels such parts inside an article, and it
stands in for names that the pages never use. Names such as ``ul`` or ``div`` say
how a text is laid out and not what it is for, so they carry no score, and neither
does an element around the whole page.
"""

from __future__ import annotations

import html
import math
import os
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.llm.words import blocks

# Text inside these elements is never shown as text of the page.
HIDDEN = frozenset("script style noscript template title textarea select option svg math iframe object audio video canvas".split())
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that do not divide the text around them.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
# Elements and words in class, id and role attributes that mark parts beside the article.
BESIDE = frozenset(
    "nav header footer aside form button dialog menu sidebar navigation breadcrumb breadcrumbs banner ad ads advert adverts advertisement "
    "sponsored promo cookie cookies consent notice notices popup modal newsletter subscribe share social related comment comments reply replies "
    "discussion disqus complementary contentinfo search login".split()
)
CONTENT = frozenset(("article", "main"))
#: Elements that never hold the main text, even if a page has no other text.
NEVER_FRAME = frozenset("nav header footer aside button dialog menu".split())
#: Elements that may stand in a paragraph without ending it.
IN_PARAGRAPH = INLINE | HIDDEN | (VOID - {"hr"}) | frozenset("button label meter output picture progress rp rt ruby slot".split())

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*[^\s\"'>][^\s>]*|[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.DOTALL)
HEADING = re.compile("h[1-6]")
#: A class such as ``no-ad`` says that a part is not of that kind.
DENIED = re.compile(r"\b(?:no|not|non|without)[_-]\S*")
NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
HIDDEN_END = {name: re.compile(rf"</{name}\s*>", re.IGNORECASE) for name in HIDDEN}

#: Words counted beforehand for each mark in ``BESIDE`` as lying outside the main text.
PRIOR_WORDS = 50.0
STRONGEST = 6.0
#: Log-odds from which a class or element alone speaks against a text, about 19 words in 20 outside the main text.
AGAINST = -3.0
#: Name under which text that consists mostly of links is counted.
LINKS = "a"


@dataclass(eq=False, slots=True)
class Element:
    """An element around text: ``at`` tells it apart, ``marks`` are its name, classes, ids and role."""

    at: int
    name: str
    marks: frozenset[str]
    beside: frozenset[str]


@dataclass
class Block:
    """Text between two dividing tags, with what surrounds it.

    ``around`` are the elements around it, outermost first and without
    ``html`` and ``body``, and ``tags`` are the dividing tags since the last one.
    ``linked`` says that more than half of the text lies in links.
    """

    text: str
    around: tuple[Element, ...]
    tags: list[str]
    linked: bool = False

    @property
    def size(self) -> int:
        return self.text.count(" ") + 1


@lru_cache(10_000)
def _marks(name: str, attributes: str) -> tuple[frozenset[str], frozenset[str]]:
    """Name, classes, ids and role of an element, and those of them that mark parts beside the article."""
    found = {name}
    if "=" in attributes:
        for attribute, *values in NAMES.findall(attributes):
            if attribute.lower() == "id" and HEADING.fullmatch(name):
                continue  # a link target made from the heading's own words
            found.update(f".{x}" for x in re.split(r"[\s_-]+", DENIED.sub("", "".join(values).lower())) if x)
    return frozenset(found), frozenset(m for m in found if m.lstrip(".") in BESIDE)


def _open(around: list[tuple[str, tuple[Element, ...]]], name: str) -> int:
    """Place of the innermost open element of that name, or 0; inline elements and paragraphs do not reach out of others."""
    for k in range(len(around) - 1, 0, -1):
        if around[k][0] == name:
            return k
        if name in INLINE and around[k][0] not in INLINE or name == "p" and around[k][0] not in IN_PARAGRAPH:
            return 0
    return 0


def read_blocks(page: str) -> Iterator[Block]:
    """Text blocks in page order, character references decoded and white space made single."""
    around: list[tuple[str, tuple[Element, ...]]] = [("", ())]
    parts: list[str] = []
    tags: list[str] = []
    links: list[str] = []
    at, size, in_link = 0, len(page), False

    def block():
        whole = "".join(parts)
        text = " ".join(html.unescape(whole).split())
        linked = 2 * len("".join(links).strip()) > len(whole.strip())
        parts.clear()
        links.clear()
        if text:
            out = Block(text, around[-1][1], tags.copy(), linked)
            tags.clear()
            return out

    while at < size:
        token = TOKEN.search(page, at)
        if not token:
            break
        parts.append(page[at : token.start()])
        if in_link:
            links.append(parts[-1])
        at = token.end()
        if not token[2]:
            continue
        name = token[2].lower()
        if name == "a":
            in_link = not token[1]
        if name not in INLINE and (done := block()):
            yield done
        if token[1]:
            depth = _open(around, name)
            if depth:
                if around[depth - 1][1] != around[-1][1] and (done := block()):
                    yield done
                del around[depth:]
            continue
        if name not in IN_PARAGRAPH and (depth := _open(around, "p")):
            del around[depth:]
        if name not in INLINE:
            tags.append(name)
        if name in HIDDEN and not token[3].endswith("/"):
            end = HIDDEN_END[name].search(page, at)
            at = end.end() if end else size
        elif name not in VOID:
            elements = around[-1][1]
            if name not in ("html", "body") and (name not in INLINE or "=" in token[3]):
                marks, beside = _marks(name, token[3])
                if name not in INLINE or beside:
                    if name in INLINE and (done := block()):
                        yield done
                    elements = (*elements, Element(at, name, marks, beside))
            around.append((name, elements))
    parts.append(page[at:])
    if done := block():
        yield done


def _frame(found: list[Block]) -> tuple[bool, frozenset[int]]:
    """Whether the page marks its main text, and the elements around all of it.

    Nothing lies beside an element that holds the whole main text, whatever
    its classes say. A page marks its main text if ``article`` and ``main``
    hold at least as many words as lie in no known part. The main text is then
    the one of these elements that fewest parts beside the article enclose,
    and of those the longest.
    """
    words: Counter = Counter()
    paths, loose = {}, 0
    for b in found:
        depth = next((k for k, e in enumerate(b.around) if e.name in CONTENT), None)
        if depth is not None:
            words[b.around[depth].at] += b.size
            paths[b.around[depth].at] = b.around[: depth + 1]
        elif not any(e.beside for e in b.around):
            loose += b.size
    if words and words.total() >= loose:
        best = min(words, key=lambda at: (sum(bool(e.beside) for e in paths[at]), -words[at], at))
        return True, frozenset(e.at for e in paths[best])
    rest = [b.around for b in found if not any(e.name in NEVER_FRAME for e in b.around)]
    return False, frozenset(os.path.commonprefix([[e.at for e in x] for x in rest]))


def _beside(block: Block, frame: frozenset[int]) -> set[str]:
    """Marks that say that a block lies beside the main text."""
    return {m for e in block.around if e.beside and e.at not in frame for m in e.beside}


def _classes(block: Block) -> set[str]:
    """Classes, ids and roles around a block whose meaning is not known beforehand."""
    return {m for e in block.around for m in e.marks - e.beside if m[0] == "."}


def label_counts(page: str) -> Counter:
    """Words and tags inside and outside the marked article of one page; nothing if it marks none.

    What lies in a part known to be beside the article counts for that part's
    marks and for links. The empty name counts all other words.
    """
    found = list(read_blocks(page))
    out: Counter = Counter()
    marked, frame = _frame(found)
    for b in found if marked else ():
        beside = _beside(b, frame)
        content = {e.name for e in b.around} & CONTENT
        for mark in (beside or {"", *content, *_classes(b)}) | ({LINKS} if b.linked else set()):
            out["word", mark, bool(content) and not beside] += b.size
        for tag in b.tags:
            if not beside or tag in BESIDE:
                out["tag", tag, bool(content) and not beside] += 1
    return out


def _labelled(batches):
    for batch in blocks(batches, "html"):
        total: Counter = Counter()
        for page in batch.column("html").to_pylist():
            total.update(label_counts(page or ""))
        if total:
            kinds, names, inside = zip(*total)
            yield pa.RecordBatch.from_arrays([pa.array(kinds), pa.array(names), pa.array(inside), pa.array(list(total.values()))], ["kind", "name", "inside", "n"])


def fit_scores(rows: list[tuple[str, str, bool, int]]) -> dict[tuple[str, str], float]:
    """Log-odds of lying in the main text for each mark and tag; the empty name stands for all text in no known part."""
    counts = Counter({(kind, name, inside): float(n) for kind, name, inside, n in rows})
    names = {(kind, name) for kind, name, _ in counts} | {("word", x) for n in BESIDE for x in (n, f".{n}")}
    out = {}
    for kind, name in names:
        prior = PRIOR_WORDS if kind == "word" and name.lstrip(".") in BESIDE else 0.0
        odds = math.log((counts[kind, name, True] + 1) / (counts[kind, name, False] + 1 + prior))
        out[kind, name] = max(-STRONGEST, min(STRONGEST, odds))
    return out


def train_scores(pages: DataFrame, html_column: str = "html", training_rows: int = 20_000, least_seen: int = 20) -> dict[tuple[str, str], float]:
    """Scores from about ``training_rows`` pages, picked by a hash of the page.

    Marks seen fewer than ``least_seen`` times say nothing and are left out.
    """
    share = min(1.0, training_rows / max(pages.count(), 1))
    picked = pages.select(F.col(html_column).alias("html")).where(F.pmod(F.xxhash64("html"), F.lit(1 << 30)) < int(share * (1 << 30)))
    counted = picked.mapInArrow(_labelled, "kind string, name string, inside boolean, n long")
    totals = counted.groupBy("kind", "name").pivot("inside", [True, False]).agg(F.sum("n")).na.fill(0).where(F.col("true") + F.col("false") >= least_seen)
    rows = [(r["kind"], r["name"], side, r[str(side).lower()]) for r in totals.collect() for side in (True, False)]
    return fit_scores(rows)


def word_scores(found: list[Block], scores: dict[tuple[str, str], float]) -> tuple[list[float], list[float]]:
    """Score of one word of each block: by itself, and as part of a region.

    A class or element that stands almost only outside the main text of other
    pages decides, also within an article. Other text scores by its ``article``
    or ``main``; text outside them is no main text on a page that marks it so.
    On pages without them, text scores by how its classes compare with all
    text. There, text made of links counts against a region, but stays if the
    region goes on behind it.
    """
    marked, frame = _frame(found)
    usual = scores.get(("word", ""), 0.0)
    alone, joined = [], []
    for b in found:
        marks = [scores["word", m] for e in b.around if e.at not in frame for m in e.marks - CONTENT if ("word", m) in scores]
        if marks and min(marks) <= AGAINST:
            score = min(marks)
        elif marked:
            score = max((scores.get(("word", e.name), 0.0) for e in b.around if e.name in CONTENT), default=-1.0)
        else:
            score = 1.0 + sum(x - usual for x in marks) if scores else 0.0
        alone.append(score)
        joined.append(score + min(0.0, scores.get(("word", LINKS), 0.0)) if b.linked and not marked else score)
    return alone, joined


def _holder(region: list[tuple[Element, ...]]) -> list[int]:
    """Path of the element that holds the region: its ``article`` or ``main``, or else the innermost one around it."""
    shared = os.path.commonprefix([[e.at for e in x if e.name != "p"] for x in region])
    marked = [k for k, e in enumerate(region[0][: len(shared)]) if e.name in CONTENT] if region else []
    return shared[: marked[0] + 1] if marked else shared


def main_text(page: str, scores: dict[tuple[str, str], float]) -> str:
    """Text of the best region of a page; empty if no word scores above zero."""
    found = list(read_blocks(page))
    alone, joined = word_scores(found, scores)
    best, start, end, total, since = 0.0, 0, 0, 0.0, 0
    for k, b in enumerate(found):
        total += sum(min(0.0, scores.get(("tag", t), 0.0)) for t in b.tags)
        if total <= 0:
            total, since = 0.0, k
        total += joined[k] * b.size
        if total > best:
            best, start, end = total, since, k + 1
    whole = _holder([b.around for b, w in zip(found[start:end], joined[start:end]) if w > 0])
    held = lambda k, b: joined[k] > 0 and whole and [e.at for e in b.around[: len(whole)]] == whole
    return " ".join(b.text for k, b in enumerate(found) if alone[k] > 0 and (start <= k < end or held(k, b)))


def extract_main_text(pages: DataFrame, id_column: str = "page_id", html_column: str = "html", scores: dict[tuple[str, str], float] | None = None) -> DataFrame:
    """``id_column`` and ``text`` of every page; a missing or empty page has an empty text.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by one space in page order. The scores are
    trained on ``pages`` unless given.
    """
    scores = train_scores(pages, html_column) if scores is None else scores

    def run(batches):
        for batch in blocks(batches, "html"):
            texts = [main_text(page or "", scores) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.string())], ["id", "text"])

    rows = pages.select(F.col(id_column).alias("id"), F.col(html_column).alias("html"))
    return rows.mapInArrow(run, f"id {pages.schema[id_column].dataType.simpleString()}, text string").withColumnRenamed("id", id_column)
