"""Main text of web pages by two-pass block rules.

A page is cut into blocks at its block-level tags. The first pass decides what it
can: many links outside a marked article, or a place in a menu, footer, form, advert,
comment section and the like, make boilerplate; enough text with the share of stop words that running
text has makes content. Blocks too short or too unusual to tell stay open. In the
second pass they take the label of the nearest decided block, the one after it if
two are as near. Where a page marks its article, only blocks inside count, and
open blocks there are content unless decided neighbours in it say otherwise.

Null and empty pages give an empty text. Broken markup is read as far as it goes:
unclosed tags end with the page, an unfinished tag at the end is dropped. Repeated rows each
give their text, and an empty table an empty result.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seiscut.session import ship_package

#: Characters from which stop words can tell, their least share in running text, and the largest share of link text.
LENGTH, STOP_SHARE, LINK_SHARE = 70, 0.15, 0.4

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be by for from has he her his in is it its not of on or she that the their they this to was were which will with you "
    "au aux avec ce ces dans de des du elle en est et il je la le les leur mais ne nous on ou par pas plus pour qui que sa se ses son sur un une vous "
    "als am auch auf aus bei das dass dem den der des die ein eine einen einer er es für hat ich im in ist mit nach nicht oder sich sie sind und von war wie wird zu zum zur "
    "al como con de del el ella en es esta este la las lo los más no o para pero por que se sin su sus también un una y ya".split()
)
_BLOCK = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
_SPACE = frozenset("br td th img option".split())
_RAW = frozenset("script style title textarea noscript template svg math iframe object select canvas audio video".split())
_APART = frozenset("nav footer aside form menu dialog button fieldset".split())
_TEXTUAL = frozenset("a b blockquote code em figcaption figure h1 h2 h3 h4 h5 h6 i li p pre q span strong td th".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_MARKED = re.compile(
    r"(?<![a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|modal|nav\w*|newsletter|notices?|"
    r"popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?![a-z])"
)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_ATTRIBUTES = {"quoted": r"""(?:[^>"']|"[^"]*"|'[^']*')*+""", "plain": "[^>]*+"}
#: A comment, a tag or a declaration; with values in quotes, which may hold ">", and without regard to quotes.
_TAG, _PLAIN_TAG = (
    re.compile(rf"<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*+)({a})>|<[!?/][^>]*(?:>|\Z)", re.S) for a in _ATTRIBUTES.values()
)
_UNFINISHED = re.compile(r"<()()()[A-Za-z][^<>]*\Z")


class _Tags:
    """Finds the tags of a page in turn, in time proportional to its length however broken it is."""

    def __init__(self, page: str):
        self.page, self.last = page, page.rfind(">")
        self.pattern = _TAG
        self.never_closed: set[str] = set()

    def after(self, at: int) -> re.Match | None:
        """The next tag from a position on."""
        while (at := self.page.find("<", at)) >= 0:
            found = self.pattern.match(self.page, at) if at < self.last else None
            if not found and at < self.last and self.pattern is _TAG and _PLAIN_TAG.match(self.page, at):
                self.pattern = _PLAIN_TAG  # a quote stays open to the end of the page: quotes mean nothing from here on
                continue
            if found := found or _UNFINISHED.match(self.page, at):
                return found
            at += 1
        return None

    def end_of(self, name: str, at: int) -> int | None:
        """Where the closing tag of an element with raw content ends; None if there is none."""
        if name not in self.never_closed:
            if close := re.compile(rf"</{re.escape(name)}\b[^>]*>?", re.I).search(self.page, at):
                return close.end()
            self.never_closed.add(name)
        return None


def _is_marked(name: str, attributes: str) -> bool:
    """Whether class, id or role set an element apart; for one that holds text itself, only by a whole name."""
    names = " ".join("".join(m) for m in _NAMES.findall(attributes)).lower() if attributes else ""
    return any((_MARKED.fullmatch if name in _TEXTUAL else _MARKED.search)(n) for n in names.split())


@dataclass
class TextBlock:
    """Text between two block-level tags, and where it stands."""

    text: str
    link_chars: int
    apart: bool
    article: int

    def label(self) -> bool | None:
        """Content, boilerplate, or open (None)."""
        if self.apart or (not self.article and self.link_chars > LINK_SHARE * len(self.text)):
            return False
        if len(self.text) < LENGTH:
            return None
        words = re.findall(r"\w+", self.text.lower())
        if sum(w in STOP_WORDS for w in words) >= STOP_SHARE * len(words):
            return True
        return None if self.article else False


def text_blocks(page: str) -> Iterator[TextBlock]:
    """Cut a page into its non-empty blocks."""
    parts: list[str] = []
    links, link, at, article, articles = 0, False, 0, 0, 0
    open_articles: list[str] = []
    skip: list[str] = []  # the tag that began a region set apart, and those of its name inside

    def finish() -> Iterator[TextBlock]:
        nonlocal links
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            yield TextBlock(text, links, bool(skip), article)
        parts.clear()
        links = 0

    end, tags = len(page), _Tags(page)
    while at < end:
        tag = tags.after(at)
        text = page[at : tag.start() if tag else end]
        parts.append(text)
        links += len(text) if link else 0
        if not tag:
            break
        at = tag.end()
        closing, name, attributes = tag[1], (tag[2] or "").lower(), tag[3]
        if not name:
            continue
        if name in _RAW and not closing:
            at = tags.end_of(name, at) or (end if name in ("script", "style") else at)
            continue
        if name in _SPACE:
            parts.append(" ")
        if name == "a":
            link = not closing
        if name in _BLOCK or name in _APART:
            yield from finish()
            link = False
        if name == "main":
            skip.clear()  # no region set apart holds it, so one that is open was never closed
        if skip:
            if name == skip[0]:
                skip.pop() if closing else skip.append(name)
        elif closing or name in _VOID or name in ("body", "html"):
            if name in open_articles:
                open_articles.remove(name)
        elif name in _APART or (name == "header" and not article) or (name != "main" and _is_marked(name, attributes)):
            yield from finish()
            skip.append(name)
        elif name in ("article", "main"):
            articles += not open_articles
            open_articles.append(name)
        article = articles if open_articles else 0
    yield from finish()


def main_text(page: str) -> str:
    """The content blocks of a page in order, joined by blank lines."""
    found = list(text_blocks(page))
    if any(b.article for b in found):
        found = [b for b in found if b.article]
    labels = [b.label() for b in found]
    before: list[tuple[int, bool]] = []
    last: tuple[int, bool] | None = None
    for i, label in enumerate(labels):
        last = (i, label) if label is not None and not found[i].apart else last
        before.append(last)
    kept, following = [], None
    for i in range(len(found) - 1, -1, -1):
        label = labels[i]
        if label is not None:
            following = (i, label) if not found[i].apart else following
        else:
            near = [x for x in (following, before[i]) if x]
            label = min(near, key=lambda x: abs(x[0] - i))[1] if near else bool(found[i].article)
        if label:
            kept.append(found[i].text)
    return "\n\n".join(reversed(kept))


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add ``text`` (the main text, empty if none) and its length ``n_chars`` to every page.

    All columns but ``html_col`` are kept; columns of the two names are replaced.
    """
    kept = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]
    source = pages.select(*kept, F.coalesce(html_col, F.lit("")).alias("_html"))

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column("_html")]
            columns = [*batch.columns[: len(kept)], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "text", "n_chars"])

    ship_package(pages.sparkSession)
    schema = source.drop("_html").withColumns({"text": F.lit(""), "n_chars": F.lit(0).cast("long")}).schema
    return source.mapInArrow(extracted, schema)
