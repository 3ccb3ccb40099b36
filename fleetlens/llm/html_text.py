"""Main text of web pages by a vote on where a host keeps its articles.

Each page is cut into blocks of text, each with the path of its containers:
tags with their classes, digits left out so that `div.post-17` and
`div.post-18` are one path. A container scores high on a page if it holds much of
the article's text and little else. Spark sums the scores of each path over the
pages of a host. A page's text is then taken from the best path of its host that
the page has, or from a container around it if some of the article lies outside,
so sections, lists, leads and closing lines stay together. What the pages of a host
repeat word for word, such as a legal notice, doesn't count as text of the article.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Collection, Mapping
from html import unescape
from typing import NamedTuple
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import session
from fleetlens.llm.common import BROADCAST_ROWS, over_batches
from fleetlens.sources.tables import read_table

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|noscript|textarea|select|svg|iframe|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^>"']++|"[^"]*"|'[^']*'|["'])*+)>""",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

CONTAINERS = frozenset(
    "html body main article section div aside nav header footer form table tbody tr td ul ol dl figure blockquote dialog menu".split()
)
BLOCKS = CONTAINERS | frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre hr th thead tfoot caption figcaption address fieldset details summary head".split()
)
#: Containers that never hold an article's text.
SKIPPED_TAGS = frozenset("nav footer aside menu head button".split())
SKIPPED_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer gdpr menu nav navbar navigation newsletter pager pagination promo promotion recommended related replies respond "
    "signup sponsor sponsored".split()
)
#: Containers that hold no article either, unless they are put around the page's content.
WRAPPER_TAGS = frozenset("form dialog".split())
WRAPPER_WORDS = frozenset("login masthead modal notice paywall popup share sharing sidebar social subscribe toolbar widget widgets".split())
#: Words that leave a name's meaning as it is: `site-footer` is a footer, but `related-work` and `content-sidebar-wrap` are neither.
PLAIN_WORDS = frozenset(
    "area bar block bottom box button buttons col column container desktop form global header inner item items left link links list "
    "main mobile overlay page panel post posts primary right secondary site slot thread top wp wrap wrapper".split()
)
WORD = re.compile(r"[a-z]+")
MAIN, ARTICLE = (re.compile(rf"(?:^|(?<=>)){tag}(?:\.[^>]*)?(?=>|$)") for tag in ("main", "article"))
REPEATED_PAGES = 3
#: A path needs the votes of so many pages of its host, and of this share of them; other pages go by their own scores.
VOTING_PAGES, VOTING_SHARE = 2, 0.01
#: Pages of a host are spread over so many keys when they are joined with its votes.
SHARES = 16

#: Container path, text, characters inside links, and whether it is a first-level heading.
Block = tuple[str, str, int, bool]


def page_blocks(html: str | None) -> list[Block]:
    """Each block outside skipped containers, in page order.

    A wrapper isn't skipped if it holds most of the text outside links, or an
    article with a first-level heading. If nothing but links would be left,
    skipped text outside links is taken as well.
    """
    blocks, pieces = [], []
    stack: list[Opened] = []
    skips: list[bool] = []  # of each skipped container: whether it can be a wrapper
    links, link_depth, title, at, html = 0, 0, False, 0, html or ""

    def close_block() -> None:
        nonlocal links
        if pieces:
            if text := " ".join(unescape("".join(pieces)).split()):
                inside = stack[-1] if stack else Opened("", "")
                blocks.append(((inside.path, text, links, title), inside))
            pieces.clear()
            links = 0

    for token in TOKEN.finditer(html):
        if token.start() > at:
            pieces.append(piece := html[at : token.start()])
            links += len(piece) if link_depth else 0
        at = token.end()
        tag = (token[3] or "").lower()
        if tag == "a":
            link_depth = 0 if token[2] else 1
        elif tag == "br":
            pieces.append(" ")
        elif tag in BLOCKS:
            close_block()
            link_depth, title = 0, tag == "h1" and not token[2]
            if tag not in CONTAINERS and tag not in SKIPPED_TAGS:
                continue
            if not token[2]:
                stack.append(_opened(tag, token[4] or "", stack, skips))
            elif any(tag == opened.tag for opened in stack):
                while stack.pop().tag != tag:
                    pass
            if tag == "body" and not token[2]:
                stack[:] = [Opened("body", "body")]  # ends an unclosed head
    if at < len(html):
        pieces.append(html[at:])
    close_block()
    return _unskipped(blocks, skips)


class Opened(NamedTuple):
    """An open container: its path, the skipped containers around it, and those around its article."""

    tag: str
    path: str
    skipped: tuple[int, ...] = ()
    around_article: tuple[int, ...] = ()


def _opened(tag: str, attributes: str, stack: list[Opened], skips: list[bool]) -> Opened:
    found = {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in ATTRIBUTE.finditer(attributes)}
    names = sorted({re.sub(r"[\d>]+", "", name).strip("-_") for name in found.get("class", "").split()} - {""})
    above = stack[-1] if stack else Opened("", "")
    path = f"{above.path}>{'.'.join([tag, *names])}".lstrip(">")
    if tag == "main":
        return Opened(tag, path)
    if tag in ("html", "body", "article"):
        return Opened(tag, path, above.skipped, above.skipped if tag == "article" else ())
    words = [set(WORD.findall(name)) for name in " ".join(found.values()).split()]
    words = set().union(*(name for name in words if name <= SKIPPED_WORDS | WRAPPER_WORDS | PLAIN_WORDS))
    # A page's own header is skipped; an article's header holds its title.
    page_header = tag == "header" and not MAIN.search(path) and not ARTICLE.search(path)
    never = tag in SKIPPED_TAGS or not SKIPPED_WORDS.isdisjoint(words)
    skipped = above.skipped
    if never or page_header or tag in WRAPPER_TAGS or not WRAPPER_WORDS.isdisjoint(words):
        skipped = (*skipped, len(skips))
        skips.append(not never)
    return Opened(tag, path, skipped, above.around_article)


def _unskipped(blocks: list[tuple[Block, Opened]], skips: list[bool]) -> list[Block]:
    if not skips:
        return [block for block, _ in blocks]
    whole, held, wrappers = 0, Counter(), set()
    for (_, text, links, title), inside in blocks:
        size = max(0, len(text) - 2 * links)
        if size and all(skips[i] for i in inside.skipped):
            whole += size
            held.update(dict.fromkeys(inside.skipped, size))
            wrappers.update(inside.around_article if title else ())
    wrappers.update(i for i, size in held.items() if 2 * size > whole)
    kept = [block for block, inside in blocks if wrappers.issuperset(inside.skipped)]
    return kept if _text_blocks(kept) else _text_blocks([block for block, _ in blocks]) or kept


def _text_blocks(blocks: list[Block]) -> list[Block]:
    return [block for block in blocks if len(block[1]) > 2 * block[2]]


def _text_outside_links(blocks: list[Block]) -> list[tuple[str, float, bool]]:
    return [(path, len(text) - 2.0 * links, title) for path, text, links, title in _text_blocks(blocks)]


def _amount(found: list[tuple[str, float, bool]]) -> float:
    return sum(size for _, size, _ in found)


def is_under(path: str, container: str) -> bool:
    return not container or f"{path}>".startswith(f"{container}>")


def _article_blocks(blocks: list[Block], repeated: Collection[str]) -> tuple[list[tuple[str, float, bool]], re.Pattern | None]:
    """Path, size and title mark of the blocks that an article's container must hold, and the element they are in, if any.

    Text in `repeated` containers doesn't count, nor does text outside the main
    or article elements, unless it is the larger part of the page.
    """
    text = _text_outside_links(blocks)
    own = [found for found in text if found[0] not in repeated]
    text = own if 2 * _amount(own) >= _amount(text) else text
    for pattern in (MAIN, ARTICLE):
        inside = [found for found in text if pattern.search(found[0])]
        if inside and 2 * _amount(inside) >= _amount(text):
            titles = [found for found in text if found[2] and found not in inside]
            return inside + titles[: not any(title for *_, title in inside)], pattern
    return text, None


def _held(sizes: list[tuple[str, float]]) -> Counter:
    held = Counter()
    for path, size in sizes:
        while path:
            held[path] += size
            path = path.rpartition(">")[0]
    return held


def container_scores(blocks: list[Block], repeated: Collection[str] = ()) -> dict[str, float]:
    """The share of the article's text that each container holds, times the share of its own text that this is."""
    text, element = _article_blocks(blocks, repeated)
    held, whole = _held([(path, size) for path, size, _ in text]), _held([(path, len(text)) for path, text, *_ in blocks])
    total = _amount(text)
    return {path: size / total * size / whole[path] for path, size in held.items() if size and (not element or element.search(path))}


def article_path(blocks: list[Block], repeated: Collection[str] = (), votes: Mapping[str, float] = {}) -> str:
    """The container with most votes, or around it the lowest that holds all of the article; "" stands for the whole page.

    Without votes for any of its containers, a page goes by its own scores. The result is never a part of a main or article element.
    """
    text, element = _article_blocks(blocks, repeated)
    scores = container_scores(blocks, repeated)
    container = max(scores, key=lambda path: (votes.get(path, 0), scores[path], len(path)), default="")
    if element and (outermost := element.search(container)):
        container = container[: outermost.end()]
    while not all(is_under(path, container) for path, *_ in text):
        container = container.rpartition(">")[0]
    return container


def article_text(html: str | None, repeated: Collection[str] = (), votes: Mapping[str, float] = {}) -> str:
    """All blocks of the container that holds the page's article."""
    blocks = page_blocks(html)
    container = article_path(blocks, repeated, votes)
    return "\n".join(text for path, text, _, _ in blocks if is_under(path, container))


def repeated_containers(pages: DataFrame) -> DataFrame:
    """Containers with the same text on all pages of a host that have them, three at least: host, repeated."""

    def digests(batches):
        for batch in batches:
            found = {}
            for host, html in zip(batch["host"], batch["html"]):
                own = defaultdict(int)
                for path, text, _, _ in page_blocks(html):
                    own[path] = crc32(text.encode("utf-8", "replace"), own[path])
                for path, digest in own.items():
                    n, low, high = found.get((host, path), (0, digest, digest))
                    found[host, path] = n + 1, min(low, digest), max(high, digest)
            yield pd.DataFrame([(*key, *value) for key, value in found.items()], columns=["host", "path", "n", "low", "high"])

    found = pages.mapInPandas(digests, "host string, path string, n long, low long, high long").groupBy("host", "path")
    found = found.agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"))
    return found.where(f"n >= {REPEATED_PAGES} and low = high").select("host", F.col("path").alias("repeated"))


def voted_paths(pages: DataFrame) -> DataFrame:
    """The containers that pages of each host vote for, from pages with host, html and repeated: host, path, score."""

    def vote(batches):
        for batch in batches:
            scores, voters = Counter(), Counter()
            for host, html, repeated in zip(batch["host"], batch["html"], batch["repeated"]):
                for path, score in container_scores(page_blocks(html), () if repeated is None else set(repeated)).items():
                    scores[host, path] += score
                    voters[host, path] += 1
                voters[host, ""] += 1
            yield pd.DataFrame([(*key, scores[key], n) for key, n in voters.items()], columns=["host", "path", "score", "pages"])

    votes = pages.mapInPandas(vote, "host string, path string, score double, pages long").groupBy("host", "path")
    votes = session.cut_lineage(votes.agg(F.sum("score").alias("score"), F.sum("pages").alias("pages")))
    sizes = votes.where("path = ''").select("host", F.greatest(F.lit(VOTING_PAGES), F.col("pages") * VOTING_SHARE).alias("least"))
    return votes.where("path != ''").join(sizes, "host").where("pages >= least").select("host", "path", "score")


def _with_host(pages: DataFrame, found: DataFrame, *columns: str) -> DataFrame:
    """pages with the rows (host, ...) found for their host in one map or list.

    A few found rows are broadcast. More are joined by host and share, so that no host's pages meet in one task.
    """
    small = found.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    lists = found.groupBy("host").agg(*(F.collect_list(c).alias(c) for c in columns))
    if small:
        return pages.join(F.broadcast(lists), "host", "left")
    shares = lists.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1)).cast("array<long>")))
    return pages.withColumn("share", F.pmod(F.monotonically_increasing_id(), F.lit(SHARES))).join(shares, ["host", "share"], "left").drop("share")


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text of every row of pages (page_id, url, html).

    A null or empty html gives an empty text. Pages without a URL count as one
    host. Repeated rows stay; other columns of pages are ignored.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1), F.lit(""))).alias("host")
    hosted = pages.select(F.col("page_id").cast("long"), "url", "html", host)
    repeated = session.cut_lineage(repeated_containers(hosted.select("host", "html")))
    votes = session.cut_lineage(voted_paths(_with_host(hosted.select("host", "html"), repeated, "repeated")))

    def run(batch: pd.DataFrame) -> pd.DataFrame:
        texts = [
            article_text(html, () if known is None else set(known), {} if paths is None else dict(zip(paths, scores)))
            for html, known, paths, scores in zip(batch["html"], batch["repeated"], batch["path"], batch["score"])
        ]
        return pd.DataFrame({"page_id": batch["page_id"].astype("Int64"), "url": batch["url"], "text": texts})

    joined = _with_host(_with_host(hosted, repeated, "repeated"), votes, "path", "score").drop("host")
    return joined.mapInPandas(over_batches(run), "page_id long, url string, text string")


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
