"""Extract the main text of web pages by a minimum cut between content and boilerplate.

A page is cut into blocks of text at its block elements. A linear classifier weighs each
block's surroundings (element names, whole names in class and id), its share of link text and
its length; the weight becomes the capacity of an edge to the content or the boilerplate
terminal. Blocks that follow each other, and blocks below the same element, are joined by
smoothness edges, weaker ones where their surroundings differ. Names such as sidebar, and forms, don't count against the blocks inside if
the element wraps the page's main content. The minimum cut labels all blocks of a page at once, so a short paragraph
stays with the article around it and a long notice doesn't.

Null and empty pages give an empty text. Unclosed and cut-off markup is read as far as it
goes, in time that grows with its length however deep it is nested; scripts, styles and
comments are never text. Equal pages give equal texts.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from blotter.llm.frames import map_texts

_PIECES = re.compile(r"""<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)(?:>|$)|[^<]+|<""", re.S)
_NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = set("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = set("script style noscript template svg math head iframe object canvas audio video".split())
#: Elements that can stand in head; any other one, or text, ends it.
IN_HEAD = set("base link meta noscript script style template title".split())
RAW = set("script style textarea title iframe noscript".split())
BLOCKS = set("""address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section select summary table
tbody td textarea tfoot th thead tr ul""".split())
#: Elements that an opening tag of the same name ends.
REPEATED = set("p li dt dd tr td th option".split())

#: What each surrounding element adds to a block's weight; below 0 speaks for boilerplate.
ELEMENTS = {"article": 6, "main": 5, "nav": -20, "footer": -20, "aside": -20, "form": -20, "menu": -20, "button": -20,
            "select": -20, "textarea": -20, "dialog": -20, "header": -4}
#: The same for names in class, id and role. A name speaks for boilerplate if it consists of
#: such words and of words for parts of a page: "cookie-banner" and "site-footer" do,
#: "market-share" and "has-sidebar" don't.
NAMES = dict.fromkeys("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie
cookies disclaimer disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice pagination popup
promo promotion recommended related reply share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split(), -20)
NAMES |= dict.fromkeys("article body content entry main post story text".split(), 3)
PARTS = set("""area bar block bottom box button buttons container content desktop div footer form global head header
inline inner item items left link links list main mobile outer overlay page panel post posts primary reader right secondary
section site slot text title top unit user wrap wrapper x""".split())
#: Elements whose ids name their text, not their place on the page.
TITLED = set("h1 h2 h3 h4 h5 h6 p li dt dd".split())
LINKS, LENGTH, START = -6.0, 0.01, -0.5
FOLLOWING, RELATED = 1.0, 0.5


class Block:
    """Text between two borders of block elements."""

    def __init__(self, parent: int) -> None:
        self.parts: list[str] = []
        self.parent, self.weight, self.linked = parent, 0.0, 0

    def text(self) -> str:
        return " ".join(html.unescape("".join(self.parts)).split())


class Element:
    """What an element adds to the weight of the blocks inside: ``weight`` always, and ``blame``
    unless it wraps the page's main content."""

    def __init__(self, parent: int, name: str, weight: float, blame: float) -> None:
        self.parent, self.name, self.weight, self.blame = parent, name, weight, blame
        self.size, self.main, self.heading = 0, name == "main", name == "h1"


def weigh(elements: list[Element]) -> list[float]:
    """The weight of all around a block, for each element that may hold it.

    An element wraps the main content if it holds ``main``, an article with half of the page's
    text, half of the text and an h1, or nine tenths of the text of a page without h1.
    """
    total = sum(e.size for e in elements)
    for e in reversed(elements[1:]):
        e.main |= e.name == "article" and not e.blame and 2 * e.size >= total
        above = elements[e.parent]
        above.size += e.size
        above.main |= e.main
        above.heading |= e.heading
    page = elements[0]
    weights = [0.0]
    for e in elements[1:]:
        wraps = e.main or (2 * e.size >= page.size if e.heading else not page.heading and 10 * e.size >= 9 * page.size)
        weights.append(weights[e.parent] + e.weight + (0 if wraps else e.blame))
    return weights


def name_weights(element: str, attributes: str) -> tuple[float, float]:
    """What the names of an element add to the weight of its blocks: for and against them."""
    good: set[str] = set()
    bad: set[str] = set()
    for kind, *values in _NAMED.findall(attributes):
        if kind.lower() == "id" and element in TITLED:
            continue
        for name in "".join(values).split():
            words = [w.lower() for w in _WORDS.findall(name)]
            blamed = {w for w in words if NAMES.get(w, 0) < 0}
            good.update(w for w in words if NAMES.get(w, 0) > 0)
            if blamed and all(w in blamed or w in PARTS for w in words):
                bad |= blamed
    return sum(NAMES[w] for w in good), sum(NAMES[w] for w in bad)


def read_blocks(page: str) -> list[Block]:
    """The blocks of a page that hold text, in page order."""
    # Open elements: name, number, inside an article, hidden, inside a link, and the name and
    # number of the innermost block element. Then how many of each name are open.
    stack = [("", 0, False, False, False, "", 0)]
    opened = Counter()
    elements = [Element(0, "", 0.0, 0.0)]
    blocks = [Block(0)]
    place = 0

    def border() -> None:
        blocks.append(Block(stack[-1][6]))

    def close(name: str) -> None:
        while True:
            opened[stack[-1][0]] -= 1
            if stack.pop()[0] == name:
                return

    while found := _PIECES.match(page, place):
        place = found.end()
        name = found[2] and found[2].lower()
        if not name:
            piece = found[0]
            if piece[0] != "<" or piece == "<":
                if stack[-1][0] == "head" and piece.strip():
                    close("head")
                if not stack[-1][3]:
                    blocks[-1].parts.append(piece)
                    blocks[-1].linked += len(piece) * stack[-1][4]
                    elements[stack[-1][1]].size += len(piece.strip())
            continue
        if stack[-1][0] == "head" and not found[1] and name not in IN_HEAD:
            close("head")
        if name == "br":
            blocks[-1].parts.append(" ")
        if name in VOID:
            continue
        if found[1]:
            if opened[name]:
                close(name)
        else:
            if name in REPEATED and stack[-1][5] == name:
                close(name)
            _, parent, article, hidden, link, *around = stack[-1]
            praise, blame = name_weights(name, found[3]) if found[3] else (0, 0)
            if name in ("html", "body"):
                blame = 0
            weight = 0 if name == "header" and article else ELEMENTS.get(name, 0)
            if name == "form":
                weight, blame = 0, blame + weight
            elements.append(Element(parent, name, weight + praise, blame))
            if name in BLOCKS:
                around = name, len(elements) - 1
            stack.append((name, len(elements) - 1, article or name in ("article", "main"), hidden or name in HIDDEN, link or name == "a", *around))
            opened[name] += 1
            if name in RAW:
                end = re.compile(rf"</{name}\b", re.I).search(page, place)
                inside = page[place:end.start() if end else len(page)]
                if not stack[-1][3]:
                    border()
                    blocks[-1].parts.append(inside)
                    elements[stack[-1][1]].size += len(inside.strip())
                place = end.start() if end else len(page)
        if name in BLOCKS:
            border()
    weights = weigh(elements)
    for block in blocks:
        block.weight = weights[block.parent]
    return [b for b in blocks if b.parts and b.text()]


def minimum_cut(weights: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source when the cheapest set of edges is cut. A positive
    weight is an edge from the source, a negative one an edge to the sink."""
    source, sink = len(weights), len(weights) + 1
    ends: list[int] = []
    room: list[float] = []
    around: list[list[int]] = [[] for _ in range(len(weights) + 2)]

    def join(a: int, b: int, there: float, back: float) -> None:
        for x, y, capacity in ((a, b, there), (b, a, back)):
            around[x].append(len(ends))
            ends.append(y)
            room.append(capacity)

    for k, w in enumerate(weights):
        join(*((source, k, w, 0.0) if w > 0 else (k, sink, -w, 0.0)))
    for a, b, capacity in edges:
        join(a, b, capacity, capacity)
    while True:
        level = {source: 0}
        queue = deque([source])
        while queue:
            a = queue.popleft()
            for e in around[a]:
                if room[e] > 1e-9 and ends[e] not in level:
                    level[ends[e]] = level[a] + 1
                    queue.append(ends[e])
        if sink not in level:
            return [k in level for k in range(len(weights))]
        tried, path, at = [0] * len(around), [], source
        while True:
            if at == sink:
                least = min(room[e] for e in path)
                for e in path:
                    room[e] -= least
                    room[e ^ 1] += least
                full = next(k for k, e in enumerate(path) if room[e] <= 1e-9)
                at = ends[path[full] ^ 1]
                del path[full:]
            elif tried[at] < len(around[at]):
                e = around[at][tried[at]]
                if room[e] > 1e-9 and level.get(ends[e]) == level[at] + 1:
                    path.append(e)
                    at = ends[e]
                else:
                    tried[at] += 1
            elif path:
                at = ends[path.pop() ^ 1]
                tried[at] += 1
            else:
                break


def main_text(page: str) -> str:
    """The main text of a page: its content blocks, joined by a blank."""
    blocks = read_blocks(page)
    found = [b.text() for b in blocks]
    weights = [START + b.weight + LINKS * min(1.0, b.linked / len(t)) + min(3.0, LENGTH * len(t)) for b, t in zip(blocks, found)]

    def alike(a: int, b: int) -> float:
        return 1 / (1 + abs(blocks[a].weight - blocks[b].weight) / 2)
    edges = [(k, k + 1, FOLLOWING * alike(k, k + 1)) for k in range(len(blocks) - 1)]
    last: dict[int, int] = {}
    for k, block in enumerate(blocks):
        if block.parent in last:
            edges.append((last[block.parent], k, RELATED))
        last[block.parent] = k
    return " ".join(t for t, content in zip(found, minimum_cut(weights, edges)) if content)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Per page: its id, text and n_chars, the text's number of code points."""

    def extract(column: pa.Array) -> list[pa.Array]:
        found = [main_text(page or "") for page in column.to_pylist()]
        return [pa.array(found, pa.string()), pa.array([len(t) for t in found], pa.int64())]

    return map_texts(pages, id_col, html_col, [T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())], extract)
