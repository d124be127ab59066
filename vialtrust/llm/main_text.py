"""Main text of web pages, by agreement between the pages of a host.

Every page names the smallest container that holds its whole article. Its path of
tags and classes, without numbers, is a vote, and the votes of a host are counted in Spark.
The pages are then read again with their host's winning path, so a page with a short
article and much around it is cut like the others. A page without that path keeps its own
best container.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from vialtrust.llm.storage import joined, stored

#: Elements that hold other blocks and can hold an article.
CONTAINERS = frozenset("article aside blockquote body div fieldset footer form header main nav ol section table td ul".split())
#: Elements whose text never belongs to an article.
DROPPED = frozenset("aside button dialog footer form menu nav noscript select".split())
#: Elements whose content is not markup.
RAW = frozenset("iframe noscript script style svg template textarea title".split())
#: Elements that run within a line of text; all others end a block.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Words in a class or id that mark text around an article.
AROUND = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr login "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo promoted related replies reply share sharing sidebar "
    "signup skip social sponsor sponsored subscribe toolbar widget".split()
)
#: Share of a page's running text that a container must hold for the search to begin there.
MAJORITY = 0.8

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z)|[^'">])*+)(?:>|\Z)""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s/>="']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Container:
    """An open or closed container: its path, and whether its text is around the article.

    `named` tells that a class or id says so, which the page's content can refute.
    """

    tag: str
    path: str
    parent: int
    around: bool
    named: bool = False
    running: int = 0
    depth: int = 0


@dataclass
class Page:
    """Containers of a page, and its blocks as (container, text)."""

    containers: list[Container] = field(default_factory=lambda: [Container("", "", -1, False)])
    blocks: list[tuple[int, str]] = field(default_factory=list)


def _marks(attributes: str) -> tuple[str, bool, bool]:
    """First class name without digits, and whether the element itself or its class and id
    mark text around an article."""
    label, around, named = "", False, False
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name == "hidden":
            around = True
        elif name == "role":
            around |= value.lower() in ("navigation", "banner", "contentinfo", "complementary", "search")
        elif name in ("class", "id"):
            named |= any(word.lower() in AROUND for word in _WORDS.findall(value))
            if name == "class" and value.strip():
                label = "." + re.sub(r"\d+", "", value.split()[0])
    return label, around, named


def _settle_names(containers: list[Container]) -> None:
    """Apply class and id names, except where they would exclude the article itself.

    A name doesn't count on a container that holds the page's longest article element (or
    main element, if there is no article), nor on one with most of the running text in it.
    """
    totals = [0 if x.around else x.running for x in containers]
    for k in range(len(totals) - 1, 0, -1):
        totals[containers[k].parent] += totals[k]
    best = 0
    for tag in ("article", "main"):
        found = [k for k, x in enumerate(containers) if x.tag == tag and not x.named and not x.around]
        if found:
            best = max(found, key=totals.__getitem__)
            break
    holders, k = set(), best
    while k >= 0:
        holders.add(k)
        k = containers[k].parent
    inside = [False] * len(containers)
    for k, x in enumerate(containers):
        inside[k] = k == best or (k > 0 and inside[x.parent])
        most = inside[k] and 2 * totals[k] > totals[best]
        excluded = x.named and x.tag not in ("body", "article", "main") and k not in holders and not most
        x.around |= excluded or (k > 0 and containers[x.parent].around)


def parse(source: str) -> Page:
    """Split a page into blocks of text; unclosed and stray tags are tolerated."""
    page, current, parts, links, linked = Page(), 0, [], 0, 0
    at, end = 0, len(source)

    def close_block() -> None:
        nonlocal links, linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            page.blocks.append((current, text))
            page.containers[current].running += max(0, len(text) - linked)
        parts.clear()
        linked = 0

    while at < end:
        tag = _TAG.search(source, at)
        if tag is None:
            parts.append(source[at:])
            break
        piece = source[at : tag.start()]
        parts.append(piece)
        linked += len(piece) if links else 0
        at = tag.end()
        closing, name = tag[1], (tag[2] or "").lower()
        if not name:
            continue
        if name in RAW and not closing:
            stop = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(source, at)
            at = stop.end() if stop else end
            continue
        if name == "a":
            links = 0 if closing else 1
        if name in INLINE:
            continue
        close_block()
        if name not in CONTAINERS and name not in DROPPED:
            continue
        if closing:
            opened = current
            while opened > 0 and page.containers[opened].tag != name:
                opened = page.containers[opened].parent
            current = page.containers[opened].parent if opened > 0 else current
        else:
            label, around, named = _marks(tag[3])
            parent = page.containers[current]
            inside = parent.path.rpartition(">")[2].split(".")[0] in ("article", "main")
            around |= parent.around or name in DROPPED or (name == "header" and not inside)
            around &= name not in ("body", "article", "main") or parent.around
            page.containers.append(Container(name, f"{parent.path}>{name}{label}", current, around, named, depth=parent.depth + 1))
            current = len(page.containers) - 1
    close_block()
    _settle_names(page.containers)
    return page


def main_container(page: Page, start: str | None = None) -> str | None:
    """Path of the container that holds the whole article; None without running text.

    The search begins at `start`, or else at the deepest container with most of the running
    text. From there it goes to the enclosing article element, and on to each parent that
    adds running text: up to the main element, or without one no further than the article.
    """
    totals = [0 if x.around else x.running for x in page.containers]
    for k in range(len(totals) - 1, 0, -1):
        totals[page.containers[k].parent] += totals[k]
    fits = [k for k, x in enumerate(page.containers) if start is not None and x.path == start and not x.around]
    if not fits:
        if not totals[0]:
            return None
        fits = [k for k, total in enumerate(totals) if total >= MAJORITY * totals[0]]
    chain = [max(fits, key=lambda k: (page.containers[k].depth, totals[k]))]
    while chain[-1]:
        chain.append(page.containers[chain[-1]].parent)
    tags = [page.containers[k].tag for k in chain]
    article, main = (max((at for at, tag in enumerate(tags) if tag == name), default=-1) for name in ("article", "main"))
    found, last = chain[max(article, 0)], max(article, main)
    for k in chain[: last + 1] if last >= 0 else chain:
        if totals[k] > totals[found]:
            found = k
    return page.containers[found].path


def text_within(page: Page, path: str | None) -> str:
    """The article at `path`, or else the page's own, in page order, without what is around it."""
    path = main_container(page, path)
    if path is None:
        return ""
    inside: list[bool] = []
    for container in page.containers:
        own = container.path == path or (container.parent >= 0 and inside[container.parent])
        inside.append(own and not container.around)
    return " ".join(text for owner, text in page.blocks if inside[owner])


def _vote(pages: pa.Array) -> pa.Array:
    return pa.array([main_container(parse(page or "")) for page in pages.to_pylist()], pa.string())


def _extract(pages: pa.Array, paths: pa.Array) -> pa.Array:
    found = (text_within(parse(page or ""), path) for page, path in zip(pages.to_pylist(), paths.to_pylist(), strict=True))
    return pa.array(list(found), pa.string())


def host_of(url: Column) -> Column:
    """Lower-cased host of a URL; empty for a null URL or one without a scheme."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^.*?://([^/?#]*)", 1)), F.lit(""))


def extract_main_text(pages: DataFrame, url_column: str = "url", html_column: str = "html", out: str = "text") -> DataFrame:
    """Add the main text of each page as column `out`, replacing one of that name.

    Character references are decoded, white space within a block becomes one space, and
    blocks are joined by a space. A null or empty page gives an empty text. Pages without
    a host vote together.
    """
    vote = F.arrow_udf(_vote, StringType())
    votes = (
        pages.select(host_of(F.col(url_column)).alias("host"), vote(html_column).alias("path"))
        .where("path is not null")
        .groupBy("host", "path").count()
    )
    winners = stored(votes.groupBy("host").agg(F.max_by("path", F.struct("count", "path")).alias("path")), "paths")
    packed = pages.select(host_of(F.col(url_column)).alias("host"), F.struct("*").alias("page"))
    extract = F.arrow_udf(_extract, StringType())
    return joined(packed, winners, "host", "left").select(
        *(F.col("page")[name].alias(name) for name in pages.columns if name != out),
        extract(F.col("page")[html_column], "path").alias(out),
    )
