"""Main text of web pages, by agreement among the pages of a host.

Pages of one host share templates. Each page's containers are scored by the
running text right inside them, leaving out links and page furniture such as
menus and adverts. A container is known by its path of tags and classes,
without digits, from the top of the page. Pages vote with their scores, and the
votes are added up per host in Spark. Where the winner holds only a part of the
text, the container around it that holds nearly all of it takes its place. Every
page is then extracted at its host's path, with its headline. A page that has
little or nothing there uses its own best container.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from hashlib import blake2b
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catload.session import stored
from catload.sources.tables import read_table

#: Hosts whose winning paths may be sent to every task; beyond it they are joined by a shuffle.
MAX_SENT_HOSTS = 100_000

#: A comment, a tag or a declaration. Quotes hold a value only right after an equals sign; what is never closed runs to the end.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)", re.S)
ATTRIBUTE = re.compile(r"\b(class|id|role|hidden)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe svg xmp".split())
RAW_ENDS = {tag: re.compile(f"</{tag}[^>]*>", re.I) for tag in RAW}
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
FURNITURE = frozenset("nav header footer aside form button select menu dialog head".split()) | RAW
FURNITURE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header login masthead "
    "menu modal nav navbar navigation newsletter notice pager pagination popup promo promoted related reply replies share sharing sidebar signup social "
    "sponsor sponsored subscribe complementary contentinfo search".split()
)
#: What a wrapper of a whole page may be named for, as in "content-sidebar-wrap".
LAYOUT_NAMES = frozenset("header masthead menu nav navbar navigation search sidebar".split())
PLAIN_TOPS = frozenset(("html", "body", "article", "main"))
#: Words that go with a name of furniture, as in "share-buttons" or "related-posts"; with others, as in "related-work", it is a topic.
PART_NAMES = frozenset(
    "area banner bar block body box button buttons container form inner item items label link links list message module outer panel post posts section slot "
    "thread title tools top unit widget wrap wrapper".split()
)
#: Elements of running text, which are never furniture for their names inside an article.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre figure figcaption table".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Share of the page's running text that makes a form or a layout element its wrapper.
WRAPPER_SHARE = 0.75
#: Share of the page's running text that a container must hold to be taken as the whole.
WHOLE_SHARE = 0.9
#: Pages with a smaller share of their running text at the host's path use their own.
LEAST_SHARE = 0.05


class Element:
    __slots__ = ("tag", "parent", "path", "listed", "named", "layout", "furniture", "size", "in_article", "in_header")

    def __init__(self, tag: str, parent: Element | None, attributes: str):
        self.tag, self.parent, self.size = tag, parent, 0
        found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)} if attributes else {}
        classes = [re.sub(r"\d+", "", c) for c in found.get("class", "").lower().split()]
        step = ".".join([tag, *sorted({c for c in classes if c})])
        # Of one length at any depth: the hash of the parent's path and the own step.
        self.path = blake2b(f"{parent.path if parent else ''}/{step}".encode("utf-8", "replace"), digest_size=16).hexdigest()
        names = set(re.split(r"[-_\s]+", " ".join((*classes, found.get("id", "").lower(), found.get("role", "").lower()))))
        self.listed = bool(names & FURNITURE_NAMES)
        hits = names & FURNITURE_NAMES if tag not in PLAIN_TOPS and not names & {"has", "with", "no"} else frozenset()
        self.in_article = bool(parent and (parent.in_article or parent.tag in ("article", "main")))
        if hits and self.in_article:
            whole = (set(re.split("[-_]", c)) for c in (*classes, found.get("id", "").lower(), found.get("role", "").lower()))
            clear = [w for w in whole if w & FURNITURE_NAMES and w <= FURNITURE_NAMES | PART_NAMES]
            hits = hits.intersection(*[set().union(*clear)]) if tag not in PROSE else frozenset()
        # An article's own header holds its headline.
        own_header = tag == "header" and self.in_article and not parent.furniture
        self.in_header = own_header or bool(parent and parent.in_header and tag not in FURNITURE and not hits)
        self.named = tag in FURNITURE or "hidden" in found or bool(hits)
        self.layout = self.named and (tag == "form" or tag not in FURNITURE) and "hidden" not in found and hits <= LAYOUT_NAMES
        self.furniture = (self.named or bool(parent and parent.furniture)) and not self.is_headline()

    def is_headline(self) -> bool:
        return self.in_header and self.tag in HEADINGS


#: (element, inside a link, starts a block, text)
Run = tuple[Element, bool, bool, str]


def within(element: Element | None, path: str, known: dict[Element, bool]) -> bool:
    """Whether an element is at ``path`` or inside one that is; ``known`` keeps the answers."""
    chain = []
    while element and element not in known:
        chain.append(element)
        element = element.parent
    found = known[element] if element else False
    for e in reversed(chain):
        found = known[e] = found or e.path == path
    return found


def text_runs(html: str, elements: list[Element]) -> Iterator[Run]:
    """Each run of text, in page order. Adds the page's elements to ``elements``, parents first."""
    top = block = Element("html", None, "")
    elements.append(top)
    links, at, new = 0, 0, True
    while m := TOKEN.search(html, at):
        if m.start() > at:
            yield block, links > 0, new, html[at : m.start()]
            new = False
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag:
            continue
        if m[1]:
            if tag == "a":
                links = max(0, links - 1)
            elif tag not in INLINE:
                new, node = True, block
                while node and node.tag != tag:
                    node = node.parent
                if node and node.parent:
                    block, links = node.parent, 0
        elif tag in RAW:
            if not m[3].endswith("/"):  # what it holds is no markup
                end = RAW_ENDS[tag].search(html, at)
                at = end.end() if end else len(html)
        elif tag in VOID:
            new = new or tag in ("br", "hr")
        elif tag == "a":
            links += 1
        elif tag not in INLINE and tag not in ("html", "head" if block is not top else ""):
            new = True
            if block.tag == "p" or (block.tag == tag and tag in ("li", "dd", "dt", "tr", "td", "th", "option")):
                block = block.parent
            block = Element(tag, block, m[3])
            elements.append(block)
    if at < len(html):
        yield block, links > 0, new, html[at:]


def measure(elements: list[Element], runs: list[Run], leave_out: Callable[[Element], bool]) -> None:
    """Set each element's size: the running text in it, without links and what lies in elements to leave out."""
    out: dict[Element, bool] = {}
    for e in elements:
        e.size, out[e] = 0, leave_out(e) or out.get(e.parent, False)
    for block, link, _, text in runs:
        if not link and not out[block]:
            block.size += len(text.strip())
    for e in reversed(elements):
        if e.parent:
            e.parent.size += e.size


def page_runs(html: str | None) -> tuple[list[Element], list[Run]]:
    """Elements and text runs of a page, with wrappers of its content told from
    furniture. An element named like furniture is a wrapper if it holds the
    main element, or an article longer than all text outside furniture, or, for
    forms and layout names, most of the running text."""
    elements: list[Element] = []
    runs = list(text_runs(html or "", elements))
    if not any(e.named for e in elements):
        return elements, runs
    tops = [e for e in elements if e.tag in ("main", "article") and e.furniture and not e.named and not e.listed]
    if tops:
        plain = sum(len(text.strip()) for block, link, _, text in runs if not link and not block.furniture)
        measure(elements, runs, lambda e: False)
        for e in tops:
            if e.tag == "main" or e.size > plain:
                while e := e.parent:
                    e.named = False
                break
    measure(elements, runs, lambda e: e.named and not e.layout)
    least = WRAPPER_SHARE * elements[0].size
    for e in elements:
        wrapper = e.layout and e.size > 0 and e.size >= least
        e.furniture = ((e.named and not wrapper) or bool(e.parent and e.parent.furniture)) and not e.is_headline()
    return elements, runs


def container_scores(runs: list[Run]) -> dict[str, float]:
    """Share of the page's running text by container path. A block's text
    counts for its parent, and half for the grandparent; an article or main
    element also counts all text within it."""
    scores: dict[str, float] = defaultdict(float)
    for block, link, _, text in runs:
        size = 0 if link or block.furniture else len(text.strip())
        if not size:
            continue
        holder = block if block.tag in PLAIN_TOPS or not block.parent else block.parent
        near = {holder: 1.0}
        if holder.parent and holder.tag not in PLAIN_TOPS:
            near[holder.parent] = 0.5
        while holder:
            if holder.tag in ("article", "main"):
                near[holder] = 1.2 if holder.tag == "article" else 1.1
            holder = holder.parent
        for element, weight in near.items():
            scores[element.path] += weight * size
    total = sum(scores.values())
    return {path: score / total for path, score in scores.items()}


def held_shares(elements: list[Element], runs: list[Run]) -> dict[str, float]:
    """Share of the page's running text that lies anywhere within each path."""
    measure(elements, runs, lambda e: e.furniture)
    held: dict[str, float] = defaultdict(float)
    for e in elements:
        if e.size:
            held[e.path] += e.size / elements[0].size
    return held


def votes(elements: list[Element], runs: list[Run], held: dict[str, float]) -> list[tuple[str, str, float]]:
    """(path, whole, score) of the page's containers; ``whole`` is the path of
    the nearest container, itself or around it, with nearly all running text."""
    whole: dict[str, str] = {}
    for e in elements:
        if e.path not in whole:
            whole[e.path] = e.path if not e.parent or held.get(e.path, 0) >= WHOLE_SHARE else whole[e.parent.path]
    return [(path, whole[path], score) for path, score in container_scores(runs).items()]


def extract(html: str | None, path: str | None = None) -> str:
    """Headline and text of all elements at ``path``, or at the page's own best path if it has little there."""
    elements, runs = page_runs(html)
    held = held_shares(elements, runs)
    for wanted in (path, None):
        if wanted is None:
            own = votes(elements, runs, held)
            if not own:
                return ""
            wanted = min(own, key=lambda v: (-v[2], v[0]))[1]
        elif held and held.get(wanted, 0) < LEAST_SHARE:
            continue
        known: dict[Element, bool] = {}
        inside = [not block.furniture and within(block, wanted, known) for block, *_ in runs]
        headline = None
        if any(inside) and not any(i and run[0].tag == "h1" for i, run in zip(inside, runs)):
            headline = next((block for block, link, _, text in runs if block.tag == "h1" and not block.furniture and not link and text.strip()), None)
        blocks: list[str] = []
        for i, (block, _, new, text) in zip(inside, runs):
            if not i and block is not headline:
                continue
            if new or not blocks:
                blocks.append("")
            blocks[-1] += unescape(text)
        text = " ".join(" ".join(blocks).split())
        if text:
            return text
    return ""


def host_paths(pages: DataFrame) -> DataFrame:
    """host and path: the container path with most votes among the host's
    pages, moved up to where most pages that have it hold nearly all their text."""

    def page_votes(html: str | None) -> list[dict]:
        elements, runs = page_runs(html)
        return [{"path": p, "whole": w, "score": s} for p, w, s in votes(elements, runs, held_shares(elements, runs))]

    @F.pandas_udf("array<struct<path:string,whole:string,score:double>>")
    def cast(html: pd.Series) -> pd.Series:
        return html.map(page_votes, na_action=None)

    ballots = pages.select("host", F.inline(cast("html"))).groupBy("host", "path", "whole").agg(F.sum("score").alias("votes"), F.count("*").alias("n"))
    paths = ballots.groupBy("host", "path").agg(F.sum("votes").alias("votes"), F.max_by("whole", F.struct("n", "whole")).alias("whole"))
    return paths.groupBy("host").agg(F.max_by("whole", F.struct(F.round("votes", 6), "path")).alias("path"))


def main_texts(pages: DataFrame) -> DataFrame:
    """page_id, url and text for every row of ``pages`` (page_id, url, html;
    other columns are ignored). NULL html is empty and gives ''. Pages whose
    url names no host vote together."""
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    paths = stored(host_paths(pages), "host-paths")
    if paths.count() <= MAX_SENT_HOSTS:
        paths = F.broadcast(paths)

    @F.pandas_udf("string")
    def texts(html: pd.Series, path: pd.Series) -> pd.Series:
        return pd.Series([extract(h, p) for h, p in zip(html, path)], dtype=object)

    return pages.join(paths, "host", "left").select("page_id", "url", texts("html", "path").alias("text"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every row of ``pages``, and its length in characters."""
    return main_texts(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
