"""Main text of web pages, by container paths that the pages of a host agree on."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.llm.storage import stored
from talentlake.llm.urls import host_of

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|svg|iframe|title|select)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?][^>]*>"
    r"|<[/!?a-zA-Z][^>]*\Z", re.DOTALL | re.IGNORECASE)
CLASS = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
             "strong sub sup time tt u var wbr br".split())
# Parts of a page that are not its main text: by tag, and by a word of the class, id or role.
OTHER_TAGS = set("nav aside footer form button dialog menu".split())
OTHER_WORDS = set("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie "
                  "cookies footer menu nav navbar navigation newsletter notice notices popup promo promoted related "
                  "share sharing sidebar social sponsor sponsored subscribe".split())
# First words of class names that tell what a part holds, not what it is: with-sidebar, has-banner.
HOLDS = set("with has have no without".split())
# Parts of the running text, which only a whole class name marks as something else.
TEXT_TAGS = set("p h1 h2 h3 h4 h5 h6 li blockquote pre table figure".split())
# A start of one of these ends an open paragraph.
CONTAINERS = set("article main section div body td".split())
WORD = re.compile(r"[a-z]+")
SPACE = re.compile(r"\s+")


def _is_other(tag: str, names: str) -> bool:
    if tag in OTHER_TAGS or tag in ("html", "body", "main", "article"):
        return tag in OTHER_TAGS
    for name in names.lower().split():
        words = WORD.findall(name)
        if name in OTHER_WORDS or tag not in TEXT_TAGS and words and words[0] not in HOLDS and not OTHER_WORDS.isdisjoint(words):
            return True
    return False


def blocks(html: str) -> Iterator[tuple[tuple[str, ...], str]]:
    """The page's text blocks in order, with the path of containers around each.

    A path part is the tag with the class names, digits generalised. Menus,
    headers, footers, sidebars, notices, adverts, forms, comments, scripts and
    styles give no blocks. A page may be cut off anywhere.
    """
    opened: list[tuple[str, str, bool]] = []
    parts: list[str] = []
    hidden = 0

    def flush() -> Iterator[tuple[tuple[str, ...], str]]:
        text = SPACE.sub(" ", unescape("".join(parts))).strip()
        parts.clear()
        if text:
            yield tuple(label for _, label, _ in opened if label), text

    at = 0
    for found in TOKEN.finditer(html):
        if not hidden and found.start() > at:
            parts.append(html[at:found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br" and not hidden:
                parts.append(" ")
        elif parts:
            yield from flush()
        if found[2]:
            for depth in range(len(opened) - 1, -1, -1):
                if opened[depth][0] == tag:
                    hidden -= sum(other for _, _, other in opened[depth:])
                    del opened[depth:]
                    break
        elif tag not in VOID:
            names = " ".join(a or b or c for a, b, c in CLASS.findall(found[4])) if found[4] else ""
            inner = any(label.startswith(("article", "main")) for _, label, _ in opened)
            other = _is_other(tag, names) or tag == "header" and not inner
            if tag in INLINE and not other and not hidden:
                continue
            label = tag + "".join(f".{w}" for w in re.sub(r"\d+", "0", names).split()) if tag in CONTAINERS else ""
            opened.append((tag, label, other))
            hidden += other
    if not hidden and at < len(html):
        parts.append(html[at:])
    yield from flush()


def container_scores(html: str) -> dict[tuple[str, ...], float]:
    """Characters of text under each container path; those of an article or main part count one and a half times."""
    scores: dict[tuple[str, ...], float] = {}
    for path, text in blocks(html):
        for depth in range(1, len(path) + 1):
            weight = 1.5 if path[depth - 1].startswith(("article", "main")) else 1
            scores[path[:depth]] = scores.get(path[:depth], 0) + weight * len(text)
    return scores


def best_container(scores: dict[tuple[str, ...], float]) -> tuple[str, ...]:
    """The path with the highest score; of containers that hold the same text the outermost.

    On other pages of the host the outer one may hold more, such as a heading.
    """
    return max(scores, key=lambda path: (scores[path], -len(path), path))


def main_text(html: str, container: tuple[str, ...] | None) -> str:
    """Blocks under the container, one a line; a page without the container gives those of its own best one."""
    found = list(blocks(html))
    inside = [text for path, text in found if path[:len(container)] == container] if container else []
    if not inside and found:
        scores = container_scores(html)
        best = best_container(scores) if scores else ()
        inside = [text for path, text in found if path[:len(best)] == best]
    return "\n".join(inside)


def host_containers(pages: DataFrame) -> DataFrame:
    """``host`` and the ``container`` path that most of its pages vote for; ties go to the first in order."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, paths = [], []
            for host, html in zip(batch.column("host"), batch.column("html")):
                scores = container_scores(html.as_py() or "")
                if scores:
                    hosts.append(host.as_py())
                    paths.append(list(best_container(scores)))
            yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(paths, pa.list_(pa.string()))],
                                             ["host", "container"])

    votes = pages.select("host", "html").mapInArrow(vote, "host string, container array<string>")
    return votes.groupBy("host", "container").agg(F.count("*").alias("n")).groupBy("host").agg(
        F.min_by("container", F.struct(-F.col("n"), "container")).alias("container"))


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row of ``pages`` (``page_id``, ``url``, ``html``).

    Each page votes for the container with most text; the winning path of its
    host is then read from all of the host's pages. Text is decoded, white space
    within a block is one space and blocks are joined by line feeds. A null or
    empty page has the empty text; a null URL counts as the empty host. Repeated
    rows stay; other columns are not read.
    """
    hosted = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    chosen = stored(host_containers(hosted), "host_containers")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "", tuple(path.as_py() or ()))
                     for html, path in zip(batch.column("html"), batch.column("container"))]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    kind = hosted.schema["page_id"].dataType.simpleString()
    return (hosted.join(chosen, "host", "left").select("page_id", "url", "html", "container")
            .mapInArrow(run, f"page_id {kind}, url string, text string")
            .withColumn("n_chars", F.length("text").cast("long")))
