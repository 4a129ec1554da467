"""Main text of web pages, from the container paths that a host's pages agree on.

Every page is parsed once to find the container that holds nearly all of its running
text, and votes for that container's path: tags and classes from the body down,
with digits generalised. Spark counts the votes of each host. Each page is then
parsed again and the text under its host's winning path is returned. A page
without text there uses its own best container.

Defined results: null, empty and text-free pages give an empty text. Pages
without a readable host vote together. Repeated rows are extracted one by one.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partgather.session import ship_to_workers

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
CONTAINERS = {"article", "body", "div", "main", "section", "table", "td"}
#: Elements that are never part of the main text.
NOISE_TAGS = {
    "aside", "button", "dialog", "footer", "form", "head", "header", "iframe", "menu", "nav", "noscript", "object", "script",
    "select", "style", "svg", "template", "textarea", "title",
}
#: Words in classes, ids and roles that mark menus, notices, adverts, reader comments and the like.
NOISE_WORD = re.compile(
    r"(ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|disqus|footer|header|masthead|menu|modal|"
    r"nav|navbar|navigation|newsletter|notices?|popup|promo\w*|related|replies|search|share|sharing|sidebar|social|sponsor\w*|subscribe|"
    r"toolbar|widget)"
)
#: Those of them that topics are named for as well. With other words they count only if all of these name a place or shape.
TOPICAL = {"banner", "comment", "header", "menu", "notice", "notices", "related", "search", "share", "sharing", "social"}
PLACES = {
    "area", "article", "bar", "block", "bottom", "box", "button", "buttons", "container", "content", "entry", "form", "icons", "inner", "items",
    "left", "links", "list", "main", "media", "page", "panel", "post", "posts", "primary", "right", "section", "site", "top", "wrapper",
}
#: With one of these, a name tells what an element has or allows (no-sidebar, comments-open), not what it is.
STATES = {"allowed", "closed", "disabled", "enabled", "has", "hide", "no", "non", "not", "off", "on", "open", "with", "without"}


@lru_cache(1 << 16)
def is_noise(names: str) -> bool:
    """Whether one of these classes, ids or roles marks an element that is no main text."""
    for name in names.lower().split():
        words = re.findall(r"[a-z]+", name)
        noise = {w for w in words if NOISE_WORD.fullmatch(w)}
        if noise and STATES.isdisjoint(words) and (noise - TOPICAL or PLACES.issuperset(set(words) - noise)):
            return True
    return False


#: A comment or declaration, an element whose content is no markup, or a tag with its attributes.
MARKUP = re.compile(
    r"<!--.*?(?:-->|$)|<[!?][^>]*>|<(?:script|style|textarea|title)\b.*?(?:</(?:script|style|textarea|title)\s*>|$)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)


#: Keys over which the pages of one host are spread.
HOST_SHARES = 64
#: Share of a page's text that its main container holds at least.
NEARLY_ALL = 0.9


def outwards(path: str) -> list[str]:
    """The path itself and those of all containers around it, the whole page last."""
    parts = path.split(">")
    return [">".join(parts[:n]) for n in range(len(parts), 0, -1)]


class PageText:
    """The text outside noise elements, run by run, with its container path."""

    def __init__(self, html: str | None):
        self.open: list[tuple[str, str, bool]] = []
        self.path, self.noisy, self.links = "", False, 0
        self.runs: list[tuple[str, str]] = []
        self.weights: Counter[str] = Counter()
        self.in_title, self.titles = False, set()
        html, end = html or "", 0
        for tag in MARKUP.finditer(html):
            self.add(html[end : tag.start()])
            end = tag.end()
            if tag[2] and tag[1]:
                self.end_tag(tag[2].lower())
            elif tag[2]:
                self.start_tag(tag[2].lower(), tag[3])
        self.add(html[end:])

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag not in INLINE:
            self.runs.append((self.path, " "))
            if self.open and self.open[-1][0] == "p":
                self.leave(len(self.open) - 1)
        if tag in VOID:
            return
        self.links += tag == "a"
        self.in_title |= tag == "h1"
        names = {k.lower(): x or y or z for k, x, y, z in NAMES.findall(attributes)} if "=" in attributes else {}
        noise = tag in NOISE_TAGS or tag not in ("html", "body") and any(map(is_noise, names.values()))
        if noise or tag in CONTAINERS or tag == "p":
            self.open.append((tag, self.path, self.noisy))
            self.noisy |= noise
            if tag in CONTAINERS:
                classes = re.sub(r"\d+", "#", ".".join(sorted(names.get("class", "").split())))
                self.path += f">{tag}.{classes}" if classes else f">{tag}"

    def end_tag(self, tag: str) -> None:
        if tag not in INLINE:
            self.runs.append((self.path, " "))
        self.links -= tag == "a" and self.links > 0
        self.in_title &= tag != "h1"
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                return self.leave(i)

    def leave(self, i: int) -> None:
        _, self.path, self.noisy = self.open[i]
        del self.open[i:]

    def add(self, data: str) -> None:
        if data and not self.noisy:
            data = unescape(data)
            self.runs.append((self.path, data))
            if not self.links:
                self.weights[self.path] += len(data.strip())
                if self.in_title and data.strip():
                    self.titles.add(self.path)

    def best_path(self) -> str | None:
        """Path of the container that holds the main text; null if all text is links or noise.

        That is the article or main element around the longest text, or else the deepest container
        with nearly all text that is no link, or one around it that adds text of its own or the title."""
        best = max(self.weights, key=lambda path: (self.weights[path], path), default="")
        if around := re.match(r".*?>(article|main)(\.[^>]*)?(?=>|$)", best):
            return around[0]
        below: Counter[str] = Counter()
        for path, weight in self.weights.items():
            for outer in outwards(path):
                below[outer] += weight
        if not below[""]:
            return None
        best = max((path for path in below if below[path] >= NEARLY_ALL * below[""]), key=lambda path: path.count(">"))
        for outer in outwards(best):
            if outer and not re.search(r">body[^>]*$", outer):
                if self.weights[outer] or any(path.startswith(outer + ">") and not (path + ">").startswith(best + ">") for path in self.titles):
                    best = outer
        return best

    def text(self, path: str) -> str:
        """Text under ``path``: white space becomes one space, also between blocks."""
        return " ".join("".join(run for own, run in self.runs if own == path or own.startswith(path + ">")).split())


def voted_path(html: pd.Series) -> pd.Series:
    return html.map(lambda h: PageText(h).best_path()).astype(object)


def main_text(html: pd.Series, path: pd.Series) -> pd.Series:
    def extract(h: str | None, agreed: str | None) -> str:
        page = PageText(h)
        return (page.text(agreed) if agreed is not None else "") or page.text(page.best_path() or "")

    return pd.Series([extract(h, p) for h, p in zip(html, path)], dtype=object)


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page."""
    ship_to_workers(pages.sparkSession)
    host = F.lower(F.coalesce(F.regexp_extract(url_col, r"^(?:\w+:)?//(?:[^/@]*@)?([^/:?#]+)", 1), F.lit("")))
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host.alias("host"))
    votes = rows.select("host", F.pandas_udf(voted_path, "string")("html").alias("path")).where("path is not null").groupBy("host", "path").count()
    agreed = votes.groupBy("host").agg(F.max_by("path", F.struct("count", "path")).alias("path"))
    # a host's path is copied to several keys, so that no task gets all pages of a large host
    copies = agreed.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(HOST_SHARES - 1))))
    rows = rows.withColumn("share", F.pmod(F.xxhash64("page_id"), F.lit(HOST_SHARES)).cast("int"))
    return rows.join(copies, ["host", "share"], "left").select("page_id", "url", F.pandas_udf(main_text, "string")("html", "path").alias("text"))
