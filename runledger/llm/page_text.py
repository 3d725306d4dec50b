"""The main text of web pages by minimum-cut labelling.

A page becomes a row of text blocks. What a classifier charges for calling a
block content or boilerplate are the capacities to the two terminals; blocks
next to each other, and blocks of one container, are joined by smoothness
edges, so a short paragraph goes with its neighbours. The minimum cut
separates the article from menus, adverts, footers and the like.

Pages are read with a tolerant tag scanner rather than a full parser: tags may
stay open or be cut off, and the text of every block is kept whole.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.llm.storage import pages
from runledger.llm.words import pieces

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|noscript|svg|iframe|object|title|textarea)\b"
    r"(?:\"[^\"]*\"|'[^']*'|[^'\">])*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)(?:>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark "
             "q ruby rb rt rp s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Opening one of these ends an open one of the same group in the same container.
SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"},
            "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
BOILERPLATE_TAGS = {"nav", "footer", "aside", "form", "button", "menu", "dialog", "fieldset", "option"}
#: Names that tell how a page is laid out, not what an element holds.
LAYOUT_NAMES = re.compile(r"(?:^|\s)(?:(?:has|no|with|without|is)[_-]\S*|\S*[_-](?:open|closed|fixed|static|sticky|"
                          r"enabled|disabled|on|off|layout))(?=\s|$)", re.I)
BOILERPLATE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|foot|"
    r"gdpr|menu|modal|nav\w*|newsletter|notice|pagination|pager|popup|promo\w*|"
    r"recommend\w*|related|replies|reply|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|"
    r"tags|toolbar|widget|complementary|contentinfo|navigation|search|alert)(?:$|[\s_-])", re.I)
HEADER_NAMES = re.compile(r"(?:^|[\s_-])(?:header|masthead|topbar)(?:$|[\s_-])", re.I)
CONTENT_NAMES = re.compile(r"(?:^|[\s_-])(?:article|content|entry|main|post|story|text|body)(?:$|[\s_-])", re.I)
SURE = 1000
HEADER = -1
#: These may end without a tag, so nothing is placed in them.
UNHELD = {"head", "select", "optgroup"}


class Container(NamedTuple):
    """An element that holds blocks."""

    parent: int
    tag: str
    mark: int  # what its own tag and names say: below 0 boilerplate, above 0 content


class Block(NamedTuple):
    text: str
    path: tuple[int, ...]  # numbers of the containers around it, from the outside in
    tag: str
    linked: int            # characters inside links


def _mark(tag: str, attributes: str) -> int:
    names = " ".join(m.strip("\"'") for m in NAMES.findall(attributes)) if "=" in attributes else ""
    names = LAYOUT_NAMES.sub(" ", names)
    if tag in BOILERPLATE_TAGS or (names and tag not in ("html", "body", "main") and BOILERPLATE_NAMES.search(names)):
        return -SURE
    if tag == "header" or HEADER_NAMES.search(names):
        return HEADER
    if tag == "article":
        return 60
    return 40 if tag == "main" or CONTENT_NAMES.search(names) else 0


def read_blocks(source: str) -> tuple[list[Block], list[Container]]:
    """The text blocks of a page in page order, and all containers."""
    found: list[Block] = []
    containers = [Container(0, "", 0)]
    texts: list[str] = []
    linked = links = 0
    stack = [("", 0)]  # tag and number

    def close_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(texts)).split())
        if text:
            found.append(Block(text, tuple(s[1] for s in stack[1:]), stack[-1][0], linked))
        texts.clear()
        linked = 0

    position = 0
    for token in TOKEN.finditer(source):
        if token.start() > position:
            run = source[position:token.start()]
            texts.append(run)
            linked += len(run) if links else 0
        position = token.end()
        tag = token[3]
        if tag is None:
            if token[1] and token[1].lower() != "svg":
                close_block()
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "a":
                links = 0 if token[2] else 1
            elif tag == "br":
                texts.append(" ")
            continue
        close_block()
        links = 0
        if token[2]:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] == tag:
                    del stack[k:]
                    break
        elif tag not in VOID and tag not in UNHELD:
            if len(stack) > 1 and (stack[-1][0] in ("p", "option") or stack[-1][0] in SIBLINGS.get(tag, ())):
                stack.pop()
            containers.append(Container(stack[-1][1], tag, _mark(tag, token[4] or "")))
            stack.append((tag, len(containers) - 1))
    texts.append(source[position:])
    close_block()
    return found, containers


def standings(blocks: list[Block], containers: list[Container]) -> list[int]:
    """What all containers around a text say about it, for each container.

    Names are chosen freely, and some sites put the whole page into a form.
    An element that is marked as boilerplate but holds most of the page's text
    and its heading or article is a wrapper, and its mark does not count.
    """
    plain, heart = [0] * len(containers), [False] * len(containers)
    for k, (_, tag, mark) in enumerate(containers):
        heart[k] = tag == "h1" or (tag in ("article", "main") and mark > 0)
    for block in blocks:
        plain[block.path[-1] if block.path else 0] += max(len(block.text) - block.linked, 0)
    for k in range(len(containers) - 1, 0, -1):
        plain[containers[k].parent] += plain[k]
        heart[containers[k].parent] |= heart[k]
    found = [0] * len(containers)
    for k, (parent, tag, mark) in enumerate(containers[1:], 1):
        outer = found[parent]
        if outer <= -SURE:
            found[k] = outer
        elif mark == HEADER:  # outside an article it is the site's; inside, it holds the title
            found[k] = outer if outer >= 40 else -SURE
        elif mark < 0:
            found[k] = outer if heart[k] and 2 * plain[k] > plain[0] else -SURE
        else:
            found[k] = max(outer, mark)
    return found


def costs(block: Block, standing: int) -> int:
    """How much dearer it is to call the block boilerplate than content (below 0: cheaper)."""
    if standing <= -SURE:
        return -SURE
    length = len(block.text)
    score = standing + min(length, 400) // 10 - 12
    if re.search(r"[.!?:;](?:\s|$)", block.text):
        score += 8
    if re.fullmatch(r"h[1-6]", block.tag):
        score += 12
    score -= int(60 * min(block.linked / max(length, 1), 1))
    if block.text.startswith(("©", "Copyright")):
        score -= 60
    return score


def label(gain: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """Minimum cut: True for the nodes on the content side.

    ``gain`` is the capacity from the content terminal (positive) or to the
    boilerplate terminal (negative), ``edges`` are (node, node, capacity) in
    both directions. Each round finds the distances from all nodes with
    supply and then fills every path that leads away from them, so the rounds
    are few however long the page is.
    """
    supply = list(gain)
    out: list[list[int]] = [[] for _ in gain]
    to: list[int] = []
    room: list[int] = []  # edge k leads back as edge k ^ 1
    for a, b, capacity in edges:
        out[a].append(len(to))
        out[b].append(len(to) + 1)
        to += [b, a]
        room += [capacity, capacity]
    while True:
        queue = [node for node, left in enumerate(supply) if left > 0]
        level = [-1] * len(gain)
        for node in queue:
            level[node] = 0
        sources, demand = list(queue), False
        for node in queue:
            demand = demand or supply[node] < 0
            for edge in out[node]:
                if room[edge] > 0 and level[to[edge]] < 0:
                    level[to[edge]] = level[node] + 1
                    queue.append(to[edge])
        if not demand:
            return [distance >= 0 for distance in level]
        turn = [0] * len(gain)
        for source in sources:
            node, path = source, []
            while supply[source] > 0:
                if supply[node] < 0:
                    flow = min(supply[source], -supply[node], *[room[edge] for edge in path])
                    for edge in path:
                        room[edge] -= flow
                        room[edge ^ 1] += flow
                    supply[source] -= flow
                    supply[node] += flow
                    node, path = source, []
                elif turn[node] == len(out[node]):
                    if not path:
                        break
                    node = to[path.pop() ^ 1]
                    turn[node] += 1
                else:
                    edge = out[node][turn[node]]
                    if room[edge] > 0 and level[to[edge]] == level[node] + 1:
                        path.append(edge)
                        node = to[edge]
                    else:
                        turn[node] += 1


def main_text(source: str) -> str:
    """The blocks on the content side of the cut, joined by blank lines."""
    blocks, containers = read_blocks(source)
    standing = standings(blocks, containers)
    gain = [costs(block, standing[block.path[-1] if block.path else 0]) for block in blocks]
    edges = []
    hubs: dict[int, int] = {}
    for k, block in enumerate(blocks):
        near = block.path[:-1][-1:]
        if gain[k] <= -SURE:  # says nothing about its neighbours
            continue
        if k and gain[k - 1] > -SURE:
            before = blocks[k - 1].path
            shared = sum(1 for a, b in zip(before, block.path) if a == b)
            apart = max(len(before), len(block.path)) - shared
            edges.append((k - 1, k, 16 // (1 + apart)))
        if near:
            if near[0] not in hubs:
                hubs[near[0]] = len(gain)
                gain.append(0)
            edges.append((k, hubs[near[0]], 6))
    content = label(gain, edges)
    return "\n\n".join(block.text for block, keep in zip(blocks, content) if keep)


def _text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "html"):
        texts = [main_text(source) for source in piece.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [piece.column("id"), piece.column("url"), pa.array(texts, pa.string()),
             pa.array([len(text) for text in texts], pa.int64())], ["id", "url", "text", "n_chars"])


def extract_text(table: DataFrame, id_column: str = "page_id", url_column: str = "url",
                 html_column: str = "html") -> DataFrame:
    """Id, URL, main ``text`` and its length in characters, one row per row of ``table``.

    A null, empty or text-free page gives an empty text.
    """
    kind = table.schema[id_column].dataType.simpleString()
    picked = table.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"),
                          F.coalesce(html_column, F.lit("")).alias("html"))
    return (picked.mapInArrow(_text_batches, f"id {kind}, url string, text string, n_chars long")
            .withColumnRenamed("id", id_column).withColumnRenamed("url", url_column))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages."""
    return extract_text(pages(spark, folder))
