"""The main text of web pages, found by composite text density.

A node is dense if it holds many characters per tag and few of them in links.  The subtree
whose children's densities have the largest sum is the main text; the least density on the way
from it up to the body is the threshold that other parts must reach to count as main text too.
Parts that never are main text by their element or name are left out before measuring.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that do not interrupt a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
#: Elements that hold menus, notices, forms, scripts or other things than an article's text.
LEFT_OUT = frozenset("applet aside audio button canvas dialog embed fieldset footer form frame frameset head iframe input map menu nav "
                     "noframes noscript object script select style svg template textarea title video".split())
#: Roles of such parts.
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
#: Words that name such parts in classes and ids.
NAMES = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
                  "masthead menu modal nav navbar navigation newsletter notice popup promo promotion related respond share sharing sidebar "
                  "signup social sponsor sponsored subscribe toolbar widget".split())
#: Open elements that a start tag ends, by the tag, and the elements within which they are looked for.
_ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
         "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"})}
_KEPT = frozenset(("html", "body", "main"))
_HEAD = frozenset("base link meta noscript script style template title".split())


def _is_left_out(tag: str, attributes: dict[str, str | None], in_article: bool) -> bool:
    if tag in LEFT_OUT or tag == "header" and not in_article:
        return True
    if tag in _KEPT:
        return False
    if "hidden" in attributes or attributes.get("aria-hidden") == "true" or (attributes.get("role") or "").lower() in ROLES:
        return True
    for name in f"{attributes.get('class') or ''} {attributes.get('id') or ''}".lower().split():
        parts = re.split("[-_]+", name)
        if parts[0] in NAMES or parts[-1] in NAMES and tag != "article":
            return True
    return False


class _Page(HTMLParser):
    """The nodes of a page in page order, with the text that each holds itself."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.ends, self.texts = ["#page"], [0], [0], []
        self.open, self.counts, self.left_out, self.block = [0], Counter(), 0, 0
        self.feed(html)
        self.close()
        self._close_to(0)
        self.ends[0] = len(self.tags)

    def _close_to(self, depth: int) -> None:
        """End the open nodes from ``depth`` on; the first, the page, stays open."""
        for node in reversed(self.open[max(1, depth):]):
            self.ends[node] = len(self.tags)
            self.counts[self.tags[node]] -= 1
        del self.open[max(1, depth):]
        if self.left_out >= len(self.open):
            self.left_out = 0

    def _close_last(self, tags: set[str], within: set[str]) -> None:
        if any(self.counts[tag] for tag in tags):
            for depth in range(len(self.open) - 1, 0, -1):
                tag = self.tags[self.open[depth]]
                if tag in tags:
                    self._close_to(depth)
                if tag in tags or tag in within:
                    return

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag not in _HEAD:
            self._close_last({"head"}, set())
        if tag not in INLINE:
            self.block += 1
            self._close_last({"p"}, {"table", "button", "object"})
        if tag in _ENDS:
            self._close_last(*_ENDS[tag])
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID:
            return
        self.parents.append(self.open[-1])
        self.open.append(len(self.tags))
        self.tags.append(tag)
        self.ends.append(0)
        self.counts[tag] += 1
        if not self.left_out and _is_left_out(tag, dict(attributes), bool(self.counts["article"] or self.counts["main"])):
            self.left_out = len(self.open) - 1

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.block += 1
        if self.counts[tag] and tag not in ("html", "body"):
            depth = len(self.open) - 1
            while self.tags[self.open[depth]] != tag:
                depth -= 1
            self._close_to(depth)

    def handle_data(self, data: str) -> None:
        if not self.left_out:
            self.texts.append((self.open[-1], self.block, data))


def _density(chars: int, tags: int, link_chars: int, link_tags: int, link_share: float) -> float:
    """Characters per tag, the higher the fewer of them are in links; ``link_share`` is that of the whole body."""
    if not chars:
        return 0.0
    tags = max(1, tags)
    if not link_share:
        return chars / tags
    base = math.log(chars / max(1, chars - link_chars) * link_chars + link_share * chars + math.e)
    return chars / tags * max(0.0, math.log(chars / max(1, link_chars) * tags / max(1, link_tags))) / math.log(base)


def _chosen(page: _Page) -> list[int]:
    """The topmost nodes of the main text."""
    count = len(page.tags)
    chars, tags, link_chars, link_tags, own = ([0] * count for _ in range(5))
    for node, _, text in page.texts:
        own[node] += len(text.strip())
    for node in range(count - 1, -1, -1):
        chars[node] += own[node]
        if page.tags[node] == "a":
            link_chars[node], link_tags[node] = chars[node], tags[node] + 1
        if node and chars[node]:
            up = page.parents[node]
            chars[up] += chars[node]
            tags[up] += tags[node] + 1
            link_chars[up] += link_chars[node]
            link_tags[up] += link_tags[node]
    if not chars[0]:
        return []
    share = link_chars[0] / chars[0]
    density = [_density(*values, share) for values in zip(chars, tags, link_chars, link_tags)]
    sums = [_density(n, 1, 0, 0, share) for n in own]
    for node in range(1, count):
        sums[page.parents[node]] += density[node]
    best = list(range(count))
    for node in range(count - 1, 0, -1):
        up = page.parents[node]
        if (sums[best[node]], -best[node]) > (sums[best[up]], -best[up]):
            best[up] = best[node]
    node, path = best[0], [best[0]]
    while node:
        node = page.parents[node]
        path.append(node)
    articles = [node for node in path if page.tags[node] == "article"]
    if articles:
        return articles[-1:]
    threshold, chosen, waiting = min(density[node] for node in path), set(), [0]
    children = [[] for _ in range(count)]
    for node in range(1, count):
        children[page.parents[node]].append(node)
    while waiting:
        node = waiting.pop()
        if density[node] >= threshold and chars[node]:
            chosen.add(best[node])
            if best[node] != node:
                waiting.extend(children[node])
    return sorted(chosen)


def main_text(html: str) -> str:
    """The article of a page, a line per block, without markup, menus, notices, adverts, forms and comments.

    Character references are decoded and white space within a block is one space.  A page's
    article element is taken whole if the densest part lies in it, so that its headings stay.
    """
    page = _Page(html)
    ends, until = {node: page.ends[node] for node in _chosen(page)}, 0
    kept = [False] * len(page.tags)
    for node in range(len(page.tags)):
        until = max(until, ends.get(node, 0))
        kept[node] = node < until
    blocks: dict[int, list[str]] = {}
    for node, block, text in page.texts:
        if kept[node]:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text``, the main text, of every page with whole ``html``; null counts as empty.

    Every row gives one row, repeated ones included; a page without text gives an empty text.
    """

    def extracted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start:start + 500]
                yield part.assign(html=[main_text(html) for html in part["html"]]).rename(columns={"html": "text"})

    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    types = {field.name: field.dataType.simpleString() for field in rows.schema}
    return rows.mapInPandas(extracted, f"page_id {types['page_id']}, url {types['url']}, text string")
