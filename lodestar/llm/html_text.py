"""Main text of web pages by tag-path ratios.

Every block of text lies on a path of tags from the page's root. Paths of an article carry long,
punctuated blocks; those of menus and teasers carry short ones. Per page, text length and
punctuation are averaged by path, smoothed over paths below the same element, fused into one
value, and compared with the best path's. Lists of links lose value, an ``article`` or ``main``
element adds some. Elements with the name of a region (navigation, adverts, comments and so on) lose
value too: the less else the name says, the more. Forms and readers' comments lose nearly all, however long
they are, unless they are wrapped around the page's title. Only regions by tag are out from the start.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

THRESHOLD = 0.2
ARTICLE = 1.5  # how much more a path inside an article or main element is worth
REGION = 0.02  # what an element keeps of its value if its whole name is that of a region
SHORT = 1 / 3  # worth of short lines among the article's paragraphs, as a share of the best path's

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    r"|<(script|style|noscript|template|textarea|title|svg|iframe|object|select)\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    # a quote opens a value only right after "=", anywhere else it is a letter like any other
    r"""|<(/?)([a-zA-Z][^\s/>]*+)(?=[^>]*+>)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+)*+)>"""
    r"|([^<]++|<)", re.S | re.I)
_LOOSE = re.compile(r"<()(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>|<[!?/][^>]*+>|([^<]++|<)")  # for pages with an unclosed quote
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
_HEAD = {"base", "link", "meta"}  # every other tag, or text, ends an open head
_OUTSIDE = {"head", "nav", "footer", "aside", "button", "dialog", "menu"}
_REGION = re.compile(
    r"ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|gdpr|popup|modal|nav\w*|menu|breadcrumbs?"
    r"|header|masthead|footer|sidebar|aside|widget|related|recommended|share|social|newsletter|subscribe|signup|login|search"
    r"|form|copyright|pagination|pager", re.I)
_REMARKS = re.compile(r"comments?(?:list|area|section|thread|form|box|body)?|repl(?:y|ies)|respond|disqus", re.I)
_MARKS = re.compile(r"[.,;:!?…。，！？]")
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_SCOPES = {"ul", "ol", "dl", "table", "article", "section", "main", "div", "body", "blockquote", "td", "th"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_LINES = _HEADINGS | {"p", "li", "dt", "dd", "tr", "td", "th"}  # judged with the element around them
_UNNAMED = _HEADINGS | {"html", "body", "article", "main", "p"}  # their names say nothing about regions


@dataclass(slots=True)
class Element:
    tag: str
    parent: int  # position among the page's elements, -1 for the root
    path: int  # number of its tag path
    inside: bool  # in an article or main element
    weight: float  # share of its value that an element keeps by its names; 0 in regions that are never content
    titled: tuple[str, float] = ("", 1.0)  # its id, and the weight if that only repeats the title
    size: int = 0  # characters of text, those in links, and those of strong blocks
    titles: int = 0  # main headings and main elements
    linked: int = 0
    strong: int = 0
    blocks: int = 0


@dataclass(slots=True)
class Block:
    element: int
    text: str
    linked: int


def _slug(text: str) -> str:
    return re.sub(r"[\W_]+", "-", text.lower()).strip("-")


def name_weight(names: list[str]) -> float:
    """Share of the words that don't name a region, in the name where it is least; hardly any for readers' comments."""
    words = [re.split("[_-]+", name.strip("_-")) for name in names]
    if any(_REMARKS.fullmatch(w) for each in words for w in each):
        return REGION
    return max(REGION, min((sum(not _REGION.fullmatch(w) for w in each) / len(each) for each in words), default=1.0))


def _tokens(html: str) -> Iterator[re.Match]:
    """Tags and text of ``html``.

    A tag that never ends, for want of a closing quote or bracket, would be sought to the end of the page again at every
    bracket. From the first such tag on, tags simply end at the next closing bracket, and what follows the last one is text.
    """
    for token in _TOKEN.finditer(html):
        if token[0] == "<" and html[token.end():token.end() + 2].removeprefix("/")[:1].isalpha():
            break
        yield token
    else:
        return
    last = html.rfind(">") + 1
    yield from _LOOSE.finditer(html, token.start(), max(last, token.start()))
    yield from re.compile("()()()()(.+)", re.S).finditer(html, max(last, token.start()))


def blocks(html: str) -> tuple[list[Element], list[Block]]:
    """Elements of the page, the root first, and its blocks of text outside the regions that are
    never content, in page order."""
    elements = [Element("", -1, 0, False, 1.0)]
    paths: dict[tuple[int, str], int] = {}
    stack = [0]
    still_open: Counter[str] = Counter()
    found: list[Block] = []
    pieces: list[str] = []
    linked = link = 0  # characters inside links, and the depth at which the open link began

    def end_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        if text and elements[stack[-1]].weight:
            found.append(Block(stack[-1], text, min(linked, len(text))))
            if elements[stack[-1]].tag in _HEADINGS:
                around = elements[elements[stack[-1]].parent]
                if around.titled[0] and _slug(text) == _slug(around.titled[0]):
                    around.weight = around.titled[1]
        pieces.clear()
        linked = 0

    def close(tags: set[str], scopes: set[str]) -> None:
        nonlocal link
        if not any(still_open[tag] for tag in tags):
            return
        for depth in range(len(stack) - 1, 0, -1):
            tag = elements[stack[depth]].tag
            if tag in tags:
                still_open.subtract(elements[at].tag for at in stack[depth:])
                del stack[depth:]
                link = link if link <= depth else 0
                return
            if tag in scopes:
                return

    for token in _tokens(html):
        _, closing, tag, attributes, text = token.groups()
        if elements[stack[-1]].tag == "head" and (text and text.strip() or tag and not closing and tag.lower() not in _HEAD):
            pieces.clear()
            still_open["head"] -= 1
            stack.pop()
        if text:
            pieces.append(text)
            linked += len(text) if link else 0
        elif tag:
            tag = tag.lower()
            if tag == "br":
                pieces.append(" ")
            if tag == "a":
                link = len(stack) if not closing and "href" in attributes.lower() else 0
            if tag in _INLINE:
                continue
            end_block()
            if closing:
                close({tag}, set())
                continue
            close(_CLOSES.get(tag, set()) | {"p"}, _SCOPES)
            if tag not in _VOID and not attributes.endswith("/"):
                names = [(kind.lower(), name) for kind, *value in _NAMES.findall(attributes) for name in "".join(value).split()]
                above = elements[stack[-1]]
                inside = above.inside or tag in ("article", "main")
                path = paths.setdefault((above.path, f"{tag}.{names[0][1]}" if names else tag), len(paths) + 1)
                element = Element(tag, stack[-1], path, inside, 1.0)
                if not above.weight or tag in _OUTSIDE or tag == "header" and not inside:
                    element.weight = 0.0
                elif names and tag not in _UNNAMED:
                    element.weight = name_weight([name for _, name in names])
                    element.titled = (
                        next((name for kind, name in names if kind == "id"), ""),
                        name_weight([name for kind, name in names if kind != "id"]))
                if tag == "form":
                    element.weight, element.titled = min(element.weight, REGION), ("", 1.0)
                element.titles = tag in ("h1", "main")
                elements.append(element)
                stack.append(len(elements) - 1)
                still_open[tag] += 1
    end_block()
    for block in found:
        elements[block.element].size += len(block.text)
        elements[block.element].linked += block.linked
        elements[block.element].blocks += 1
    for element in reversed(elements[1:]):
        elements[element.parent].size += element.size
        elements[element.parent].linked += element.linked
        elements[element.parent].blocks += element.blocks
        elements[element.parent].titles += element.titles
    for element in elements[1:]:
        share = 0.5 if element.titles else 0.9 if not elements[0].titles else 1.0
        if element.weight and element.blocks > 1 and element.size > share * elements[0].size:
            element.weight = 1.0  # no mere region, whatever its name
        element.weight = min(element.weight, elements[element.parent].weight)
    return elements, found


def path_values(elements: list[Element], found: list[Block]) -> dict[int, float]:
    """Fused ratio of every path: mean text length times mean punctuation, both smoothed."""
    totals: dict = defaultdict(lambda: [0, 0, 0])
    above = {}
    for block in found:
        element = elements[block.element]
        above[element.path] = elements[element.parent].path if element.parent >= 0 else -1
        for key in (element.path, ("below", above[element.path])):  # the path itself, and all paths below the same element
            total = totals[key]
            total[0] += 1
            total[1] += len(block.text)
            total[2] += len(_MARKS.findall(block.text))
    values = {}
    for path, parent in above.items():
        (n, length, marks), (m, all_length, all_marks) = totals[path], totals["below", parent]
        values[path] = (length / n + all_length / m) / 2 * (1 + (marks / n + all_marks / m) / 2)
    return values


def _weight(elements: list[Element], block: Block) -> float:
    """Share of a block's value that stays: little in lists of links and in regions."""
    element = around = elements[block.element]
    while around.tag in _LINES:
        around = elements[around.parent]
    return element.weight * min(1.0, max(0.02, 2 - 2 * around.linked / around.size))


def _home(elements: list[Element], found: list[Block], strong: list[bool]) -> set[int]:
    """Elements in the smallest one that has nearly all strong blocks, or in the article around it."""
    for block, is_strong in zip(found, strong):
        elements[block.element].strong += len(block.text) * is_strong
    for element in reversed(elements[1:]):
        elements[element.parent].strong += element.strong
    leaves = {block.element for block in found}
    home = max(i for i, e in enumerate(elements) if e.strong >= 0.9 * elements[0].strong)
    if home in leaves and home:
        home = elements[home].parent
    while elements[home].tag in _LINES:
        home = elements[home].parent
    around = home
    while around > 0 and elements[around].tag != "article":
        around = elements[around].parent
    home = around if around > 0 else home
    members = {home}
    for i in range(home + 1, len(elements)):
        if elements[i].parent in members:
            members.add(i)
    return members


def main_text(html: str | None, threshold: float = THRESHOLD) -> str:
    """Blocks of the article, one per line; empty for null or empty pages.

    Blocks that reach ``threshold`` of the best one's value are content. Short lines and
    lists in the element that holds these blocks belong to the text, and so do headings right before it
    and the page's only ``h1``, unless they are lists of links.
    """
    elements, found = blocks(html or "")
    if not found:
        return ""
    paths = path_values(elements, found)
    weights = [_weight(elements, block) for block in found]
    values = [
        paths[elements[b.element].path] * weight * (ARTICLE if elements[b.element].inside else 1) for b, weight in zip(found, weights)]
    least = threshold * max(values)
    strong = [value >= least for value in values]
    home = _home(elements, found, strong)
    titles = sum(elements[b.element].tag == "h1" for b in found)
    kept: list[str] = []
    follows = False
    for block, weight, is_strong in zip(reversed(found), reversed(weights), reversed(strong)):
        tag = elements[block.element].tag
        short = block.element in home or tag in _HEADINGS and follows or tag == "h1" and titles == 1
        follows = is_strong or short and weight * SHORT >= threshold
        if follows:
            kept.append(block.text)
    return "\n".join(reversed(kept))


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """The other columns of ``pages`` as struct ``row``, with the page's main ``text``.

    Every page is read whole and on its own, so nothing is shuffled. Rows keep their number.
    """
    others = [c for c in pages.columns if c != html]
    rows = pages.select(F.struct(*others).alias("row"), F.col(html).alias("html"))
    schema = T.StructType([rows.schema["row"], T.StructField("text", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py()) for page in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("row"), texts], names=["row", "text"])

    return rows.mapInArrow(run, schema)
