"""The main text of web pages, found by block rules in two passes.

A page is read once into blocks: runs of text between block-level tags. Parts that
are no text of the page by their very element, role or class (menus, forms,
scripts, notices, adverts, comments and so on) are left out at once.

The first pass judges each block by its length, its share of function words and
its share of linked text. Short blocks say little about themselves and stay open.
In the second pass an open block takes the label of the nearest decided block, or
of both neighbours' better one if they are equally near.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

#: Function words of English, German, French, Spanish, Portuguese, Italian and Dutch.
STOP_WORDS = frozenset(
    """
    a an and are as at be been but by can for from had has have he her his i if in is it its not of on or our she so
    than that the their them then there these they this to was we were what when which who will with would you your
    aber als am auch auf aus bei bin bis das dass dem den der des die du durch ein eine einem einen einer er es für
    hat ich ihr im ist mit nach nicht noch nur oder sein sich sie sind über um und uns von vor war wenn wie wir wird zu zum zur
    au aux avec ce ces cette dans de du elle en est et il ils je la le les leur lui mais ne nous on ou où par pas pour
    plus qu que qui sa se ses son sont sur un une vous
    al como con cuando del el ella ellos era esta este ha hay las lo los más muy no para pero por porque sin sobre su sus
    también una uno y ya
    ao às até com da das do dos e ela ele em foi isso mais mas na nas não nem nos o os ou pela pelo quando são seu sua um uma
    alla anche che chi ci cui dal dalla degli dei della delle di gli i nel nella per più quella questo si sono tra
    aan bij dat deze dit door een haar het hij hoe ik je kan maar met naar niet nog ook op te tot uit van voor was wat ze zijn
    """.split()
)

# Elements that end the block before them and start a new one.
BLOCKS = frozenset(
    """
    address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td
    tfoot th thead tr ul
    """.split()
)
HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose start ends an open element of the same group.
SIBLINGS = {t: g for g in (("a",), ("p",), ("li",), ("dt", "dd"), ("tr",), ("td", "th"), ("option",)) for t in g}

# Elements that never hold text of the article.
DROPPED = frozenset(
    """
    applet aside audio button canvas datalist dialog footer form head iframe input map menu nav noembed noframes noscript
    object script search select style svg template textarea title video
    """.split()
)
DROPPED_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
# Classes and ids of such parts, as whole words or joined to others by - or _.
DROPPED_NAMES = re.compile(
    r"""(?:^|[\s_-])(?:ads?|advert\w*|adbox|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|popup|modal|overlay
    |newsletter|subscri\w+|sidebar|side-bar|menu|nav|navbar|navigation|breadcrumbs?|footer|masthead|comments?|respond
    |disqus|replies|share|sharing|social|related|recommended|widget|pagination|pager|login|signup|skip-link)(?:$|[\s_-])""",
    re.IGNORECASE | re.VERBOSE,
)
MAIN = frozenset(["article", "main"])

#: A text of fewer characters is short, one of more than ``LONG`` is long.
SHORT, LONG = 70, 200
#: Least share of function words in running text.
STOPS = 0.2
#: Greatest share of linked characters in running text.
LINKED = 0.3

#: Formatting tags are not tracked below this depth.
DEEPEST = 100

# One whole tag. Nothing in it can match in two ways, so a broken page takes no longer.
_TAG = re.compile(
    r"""<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|(?=[^\s"'])))*+)>""",
    re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S++)))?""")
# Elements whose content is no markup: it lasts until their own end tag.
_RAW = {
    tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE)
    for tag in ("iframe", "noembed", "noframes", "script", "style", "textarea", "title")
}
_HIDDEN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_WORD = re.compile(r"[^\W\d_]+")


@dataclass
class Block:
    """Text between block-level tags, and how much of it is linked."""

    main: bool
    heading: bool
    named: bool
    pieces: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


class _Reader:
    """Collects a page's blocks. ``open`` lists open elements as (tag, kind of part)."""

    def __init__(self, page: str) -> None:
        self.open: list[tuple[str, str]] = []
        self.counts = {"dropped": 0, "named": 0, "main": 0, "link": 0, "heading": 0}
        self.blocks: list[Block] = []
        self.current: Block | None = None
        self.has_main = False
        # Named parts around the page's main element, as in class="with-sidebar", do not count inside it.
        self.around = 0
        self._read(page)

    def _read(self, page: str) -> None:
        at = 0
        while at < len(page):
            start = page.find("<", at)
            # A bare < is text.
            while start >= 0 and not (page[start + 1 : start + 2].isalpha() or page[start + 1 : start + 2] in ("/", "!", "?")):
                start = page.find("<", start + 1)
            self._text(page[at:start] if start >= 0 else page[at:])
            if start < 0:
                return
            if not (tag := _TAG.match(page, start)):
                # A comment, a declaration, or a tag that the page ends in.
                comment = page.startswith("<!--", start)
                end = page.find("-->" if comment else ">", start)
                if end < 0 or page[start + 1].isalpha():
                    return
                at = end + (3 if comment else 1)
                continue
            closes, name, attributes = tag.groups()
            name, at = name.lower(), tag.end()
            if closes:
                self._end(name)
                continue
            self._start(name, attributes)
            if name in _RAW:
                end = _RAW[name].search(page, at)
                at = end.start() if end else len(page)

    def _kind(self, tag: str, attributes: str) -> str:
        found: dict[str, str] = {}
        if attributes.strip(" /"):
            for name, *values in _ATTRIBUTE.findall(attributes):
                found.setdefault(name.lower(), unescape("".join(values)))
        main = self.counts["main"] > 0
        role = (found.get("role") or "").lower()
        if tag in DROPPED or role in DROPPED_ROLES or (tag == "header" and not main):
            return "dropped"
        if "hidden" in found or _HIDDEN.search(found.get("style") or ""):
            return "dropped"
        if tag not in ("html", "body") and DROPPED_NAMES.search(f"{found.get('class') or ''} {found.get('id') or ''}"):
            return "named"
        if tag in MAIN or role == "main":
            return "main"
        return "link" if tag == "a" else "heading" if tag in HEADINGS else ""

    def _close(self, at: int) -> None:
        for tag, kind in self.open[at:]:
            if kind:
                self.counts[kind] -= 1
            if kind == "main" and tag != "article":
                self.around = 0
        del self.open[at:]

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCKS:
            self.current = None
            # A block-level tag ends an open paragraph or page head, as in browsers.
            if self.open and self.open[-1][0] in ("p", "head"):
                self._close(len(self.open) - 1)
        if tag in VOID:
            if tag == "br":
                self._text(" ")
            return
        if tag in SIBLINGS:
            for at in range(len(self.open) - 1, -1, -1):
                name = self.open[at][0]
                if name in SIBLINGS[tag]:
                    self._close(at)
                    break
                if name in BLOCKS:
                    break
        kind = self._kind(tag, attributes)
        if not kind and tag not in BLOCKS and len(self.open) > DEEPEST:
            return
        self.open.append((tag, kind))
        if kind == "main" and tag != "article":
            self.around = self.counts["named"]
        self.has_main = self.has_main or (kind == "main" and self.counts["named"] == self.around)
        if kind:
            self.counts[kind] += 1
            if kind in ("dropped", "named"):
                self.current = None

    def _end(self, tag: str) -> None:
        if tag in BLOCKS:
            self.current = None
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self._close(at)
                return
            # A stray end tag inside a table cell or section does not close what is around it.
            if tag not in BLOCKS and self.open[at][0] in BLOCKS:
                return

    def _text(self, data: str) -> None:
        counts = self.counts
        if counts["dropped"]:
            return
        if self.current is None:
            if not data.strip():
                return
            self.current = Block(counts["main"] > 0, counts["heading"] > 0, counts["named"] > self.around)
            self.blocks.append(self.current)
        data = unescape(data)
        self.current.pieces.append(data)
        if counts["link"]:
            self.current.linked += len("".join(data.split()))


def _judge(block: Block, known: bool) -> bool | None:
    """First pass: whether a block is main text, or None if it says too little.

    ``known`` tells whether the page is in a language whose function words are known.
    """
    size = len(block.text)
    linked = block.linked / max(len(block.text.replace(" ", "")), 1)
    if linked > LINKED:
        # The heading of an article often links to itself.
        return None if block.heading and block.main else False
    if size < SHORT:
        return None
    if block.main or not known:
        return True
    words = _WORD.findall(block.text.lower())
    stops = sum(w in STOP_WORDS for w in words) / max(len(words), 1)
    if stops >= STOPS:
        return True
    return False if size > LONG else None


def _settle(labels: list[bool | None], default: bool) -> list[bool]:
    """Second pass: open blocks take the label of the nearest decided one."""
    size = len(labels)
    before: list[tuple[int, bool | None]] = []
    at, last = -size, None
    for k, label in enumerate(labels):
        at, last = (k, label) if label is not None else (at, last)
        before.append((k - at, last))
    settled = [default] * size
    at, last = 2 * size, None
    for k in range(size - 1, -1, -1):
        at, last = (k, labels[k]) if labels[k] is not None else (at, last)
        near = [found for found in (before[k], (at - k, last)) if found[1] is not None]
        if near:
            least = min(distance for distance, _ in near)
            settled[k] = any(label for distance, label in near if distance == least)
    return settled


def main_text(html: str | None) -> str:
    """The article of one page; see :func:`extract_main_text`."""
    reader = _Reader(html or "")
    for block in reader.blocks:
        block.text = " ".join("".join(block.pieces).split())
    found = [b for b in reader.blocks if b.text]
    clean = [b for b in found if not b.named]
    if reader.has_main:
        blocks = [b for b in clean if b.main]
    else:
        # A page wrapped as a whole in an element that is named like a side part has nothing else.
        blocks = clean or [b for b in found if b.main] or found
    stops = [w in STOP_WORDS for b in blocks for w in _WORD.findall(b.text.lower())]
    known = sum(stops) >= STOPS / 4 * len(stops)
    labels = [_judge(b, known) for b in blocks]
    settled = _settle(labels, default=True)
    return "\n\n".join(b.text for b, good in zip(blocks, settled) if good)


def extract_main_text(html: Column) -> Column:
    """The main text of a page: blocks in page order, joined by an empty line.

    Character references are decoded and white space inside a block becomes one
    space. Where a page marks its article or main part, only that part is read; its
    blocks need no function words, so lists, code and names stay. A page
    with nothing but short blocks keeps them all. A null or empty page, and one without
    main text, gives an empty text.
    """

    @pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(page) for page in pages], dtype=object)

    return F.coalesce(extract(html), F.lit(""))
