"""Main text of web pages, by a wrapper learnt for each host.

Pages of a host share a template. Aligning them one after the other gives a
regular expression without alternatives, held as a tree: elements that only
some pages have become optional, runs of like elements become repeated, and
texts become slots, of which those that vary between pages hold content. The
wrapper then tells which parts of each page are its article.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Iterator
from html import unescape
from zlib import crc32

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from silbato.llm.columns import stored, table

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^>]*>|([^<]+|<)", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i ins kbd label mark q s samp small span strike strong "
                   "sub sup time tt u var".split())
ASIDE = frozenset("head nav header footer aside form button select menu dialog iframe".split())
"""Elements that never hold a page's main text; header and footer may do so inside an article."""
STRANGE_NAMES = frozenset("ad ads advert advertisement breadcrumb breadcrumbs comment comments cookie cookies nav navbar "
                          "navigation newsletter popup share social sponsor sponsored".split())
"""Words in an element's class or id that say the same, unless it is part of the layout around the articles."""
ASIDE_NAMES = STRANGE_NAMES | frozenset("banner footer header menu notice promo related sidebar".split())
"""Those and words that say so only outside an article, which may have a header or a section on related work."""
TEXT = "#"
SKIPPED = "!"      # label of inline markup that is set aside
MAX_DEPTH = 200    # deeper elements count as part of the one at that depth, as in browsers
GROUP = 4          # an element that comes again after fewer others than this is part of a repeated group
SAME_PAGES = 3     # a text that so many different pages of a host have in one place is part of the template
HOSTS_HELD = 2000


def parse(html: str) -> list:
    """The page as nested [label, children]; texts are strings, elements without end tags are closed."""
    root: list = ["", []]
    stack, tags = [root], [""]
    opened: Counter[str] = Counter()
    flat: Counter[str] = Counter()  # open elements beyond the greatest depth

    def close(depth: int) -> None:
        opened.subtract(tags[depth:])
        del stack[depth:], tags[depth:]
        flat.clear()

    for token in _TOKEN.finditer(html):
        _, slash, tag, rest, text = token.groups()
        if text is not None:
            stack[-1][1].append(text)
        elif tag is not None:
            tag = tag.lower()
            if slash:
                if flat[tag] > 0:
                    flat[tag] -= 1
                elif opened[tag] > 0:
                    close(next(i for i in range(len(tags) - 1, 0, -1) if tags[i] == tag))
                continue
            if tag not in INLINE and tag not in VOID:  # a new block ends an open paragraph, an item the one before
                closes = ("p", tag) if tag in ("li", "tr", "td", "th", "dt", "dd", "option") else ("p",)
                for i in range(len(tags) - 1, 0, -1):
                    if tags[i] in closes:
                        close(i)
                        break
                    if tags[i] not in INLINE:
                        break
            names = " ".join(next(filter(None, m), "") for m in _NAMES.findall(rest)).lower()
            if tag in INLINE:
                node = [tag if STRANGE_NAMES.isdisjoint(re.split(r"[^a-z]+", names)) else SKIPPED, []]
            else:
                node = [f"{tag}.{names}" if names else tag, []]
            stack[-1][1].append(node)
            if tag in VOID or rest.endswith("/"):
                continue
            if len(stack) > MAX_DEPTH:
                flat[tag] += 1
            else:
                stack.append(node)
                tags.append(tag)
                opened[tag] += 1
    return root


def _fold(nodes: list[dict]) -> list[dict]:
    """Elements of one label that come again at once, or after a few others, become a repeated group."""
    out: list[dict] = []
    for node in nodes:
        before = next((i for i in range(len(out) - 1, max(len(out) - 1 - GROUP, -1), -1) if out[i]["label"] == node["label"]), None)
        if before is None:
            out.append(node)
        else:
            out[before] = merge(out[before], node)
            out[before:] = [n | {"repeated": True} for n in out[before:]]
    return out


def wrapper(page: list, linked: bool = False, mark: int = 0) -> dict:
    """The wrapper of a single page: inline markup is dropped, texts are slots with their size and checksum.

    `mark` tells different pages apart.
    """
    slots: list[dict] = []

    def add(children: list, linked: bool) -> None:
        for child in children:
            if isinstance(child, str):
                if text := " ".join(child.split()):
                    slots.append({"label": TEXT, "inner": [], "chars": 0 if linked else len(text),
                                  "sum": _checksum(text), "varies": False, "pages": [mark]})
            elif child[0] in INLINE:
                add(child[1], linked or child[0] == "a")
            elif child[0] not in VOID and child[0] != SKIPPED:
                slots.append(wrapper(child, linked, mark))

    add(page[1], linked)
    return {"label": page[0], "inner": _fold(slots)}


def _checksum(text: str) -> int:
    return crc32(text.encode("utf-8", "replace"))


def merge(a: dict, b: dict) -> dict:
    """Align two wrappers of one label; what only one of them has becomes optional."""
    if a["label"] == TEXT:
        return a | {"chars": a["chars"] + b["chars"], "varies": a["varies"] or b["varies"] or a["sum"] != b["sum"],
                    "pages": sorted({*a["pages"], *b["pages"]})[:SAME_PAGES]}
    x, y = a["inner"], b["inner"]
    if [n["label"] for n in x] == [n["label"] for n in y]:
        inner = [merge(m, n) for m, n in zip(x, y)]
    else:
        common = [[0] * (len(y) + 1) for _ in range(len(x) + 1)]  # of what follows
        for i in range(len(x) - 1, -1, -1):
            for j in range(len(y) - 1, -1, -1):
                common[i][j] = (common[i + 1][j + 1] + 1 if x[i]["label"] == y[j]["label"]
                                else max(common[i + 1][j], common[i][j + 1]))
        inner, i, j = [], 0, 0
        while i < len(x) or j < len(y):
            if i < len(x) and j < len(y) and x[i]["label"] == y[j]["label"]:
                inner.append(merge(x[i], y[j]))
                i, j = i + 1, j + 1
            elif j == len(y) or i < len(x) and common[i + 1][j] >= common[i][j + 1]:
                inner.append(x[i] | {"optional": True})
                i += 1
            else:
                inner.append(y[j] | {"optional": True})
                j += 1
        inner = _fold(inner)
    flags = {k: True for k in ("optional", "repeated") if a.get(k) or b.get(k)}
    return {"label": a["label"], "inner": inner} | flags


def is_aside(label: str, in_article: bool) -> bool:
    tag, _, names = label.partition(".")
    return (tag in ASIDE and not (in_article and tag in ("header", "footer"))
            or not (STRANGE_NAMES if in_article else ASIDE_NAMES).isdisjoint(re.split(r"[^a-z]+", names)) and tag not in ("html", "body", "article", "main"))


def is_article(label: str) -> bool:
    tag, _, names = label.partition(".")
    return tag in ("article", "main") or names == "main"


def _size(node: dict) -> int:
    return node.get("chars", 0) * bool(node.get("varies"))


def unset_asides(learnt: dict) -> list[str]:
    """Labels that name an aside but belong to the layout around the host's articles.

    These elements hold an article, or most of the text that varies: `has-sidebar`
    tells what is next to the text, not what the element is.
    """
    named: list[tuple[str, int, bool]] = []

    def visit(node: dict, size: Callable[[dict], int]) -> tuple[int, bool]:
        tag, _, names = node["label"].partition(".")
        if tag == "head":
            return 0, False
        inner = [visit(n, size) for n in node["inner"]]
        total, article = size(node) + sum(n for n, _ in inner), any(a for _, a in inner)
        if is_aside(node["label"], False):
            named.append((node["label"], total, article and tag not in ("nav", "aside", "footer")))
        # An article called comment-body or related-post is no sign of the page's own.
        own = is_article(node["label"]) and not any(re.split(r"[^a-z]", n)[0] in ASIDE_NAMES for n in names.split())
        return total, article or own

    total, _ = visit(learnt, _size)
    if not total:  # a single page, or equal ones
        named.clear()
        total, _ = visit(learnt, lambda node: node.get("chars", 0))
    return sorted({label for label, size, article in named if article or 2 * size > total})


def article_paths(learnt: dict, layout: Collection[str] = ()) -> list[list[str]]:
    """Paths of labels to the elements that hold the host's articles.

    Those are all elements marked as such, or else the innermost one with all
    text that varies and is neither a link nor set aside. Labels in `layout`
    are never set aside.
    """
    def aside(node: dict) -> bool:
        return node["label"] not in layout and is_aside(node["label"], False)

    def size(node: dict) -> int:
        return 0 if aside(node) else _size(node) + sum(map(size, node["inner"]))

    def marked(node: dict, path: list[str]) -> Iterator[list[str]]:
        for n in node["inner"]:
            if is_article(n["label"]):
                yield [*path, n["label"]]
            elif not aside(n):
                yield from marked(n, [*path, n["label"]])

    if found := list(marked(learnt, [])):
        return [list(path) for path in dict.fromkeys(map(tuple, found))]
    path, node, total = [], learnt, size(learnt)
    while total and (inner := next((n for n in node["inner"] if n["label"] != TEXT and size(n) == total), None)):
        if inner.get("repeated"):
            break
        path.append(inner["label"])
        node = inner
    return [path]


def template_texts(learnt: dict) -> list[int]:
    """Checksums of the texts that different pages of the host share in one place.

    None if they make up more than a fifth of all text: then the pages are
    much alike, and what they share may well be their article.
    """
    shared, sizes = set(), [0, 0]
    nodes = [learnt]
    while nodes:
        node = nodes.pop()
        nodes += node["inner"]
        if node["label"] == TEXT:
            same = not node["varies"] and len(node["pages"]) == SAME_PAGES
            sizes[same] += node["chars"]
            if same:
                shared.add(node["sum"])
    return sorted(shared) if 4 * sizes[True] <= sizes[False] else []


def _elements(node: list, paths: list[list[str]]) -> Iterator[list]:
    """The elements at any of the paths, in the page's order."""
    if [] in paths:
        yield node
        return
    for child in node[1]:
        if not isinstance(child, str):
            # Paths leave out inline markup.
            inner = paths if child[0] in INLINE else [path[1:] for path in paths if path[0] == child[0]]
            if inner:
                yield from _elements(child, inner)


def article_text(page: list, paths: list[list[str]], layout: Collection[str] = (), template: Collection[int] = ()) -> str:
    """Text of the elements at `paths`, one line for each block, without what is set aside or part of the template."""
    level = list(_elements(page, paths)) or [page]  # a page without this part of the template: all it has
    lines, open_text = [], []

    def end_block() -> None:
        if text := " ".join(unescape("".join(open_text)).split()):
            if not template or any(_checksum(" ".join(t.split())) not in template for t in open_text if t.strip()):
                lines.append(text)
        open_text.clear()

    def walk(node: list, inside: bool) -> None:
        inside = inside or is_article(node[0])
        for child in node[1]:
            if isinstance(child, str):
                open_text.append(child)
            elif child[0] in INLINE:
                walk(child, inside)
            elif child[0] == SKIPPED:
                continue
            elif child[0] in layout or not is_aside(child[0], inside):
                end_block()
                walk(child, inside)
                end_block()
            else:
                end_block()

    for node in level:
        walk(node, False)
        end_block()
    return "\n".join(lines)


def _learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Align a task's pages host by host: a wrapper for each host, or several where a task has very many hosts."""
    learnt: dict[str, dict] = {}

    def found() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(learnt), pa.string()),
                                           pa.array([json.dumps(w) for w in learnt.values()], pa.string())], ["host", "wrapper"])

    for batch in batches:
        for host, html in zip(batch.column(0), batch.column(1)):
            html, host = html.as_py() or "", host.as_py()
            new = wrapper(parse(html), mark=_checksum(html))
            learnt[host] = merge(learnt[host], new) if host in learnt else new
        if len(learnt) > HOSTS_HELD:
            yield found()
            learnt.clear()
    yield found()


def _join_wrappers(rows: pd.DataFrame) -> pd.DataFrame:
    whole = None
    for one in sorted(rows.wrapper):
        whole = merge(whole, json.loads(one)) if whole else json.loads(one)
    layout = unset_asides(whole)
    return pd.DataFrame({"host": rows.host.iloc[:1], "wrapper": json.dumps(whole), "paths": [article_paths(whole, layout)],
                         "layout": [layout], "template": [template_texts(whole)]})


def learn_wrappers(pages: DataFrame, *, url: str = "url", html: str = "html") -> DataFrame:
    """Columns host, wrapper (as JSON), paths, layout and template, from all pages of each host.

    `paths` lead to its articles, `layout` has the labels never set aside, and
    `template` the checksums of texts that its pages share.
    """
    hosts = pages.select(host_of(url).alias("host"), F.col(html).alias("html"))
    return (hosts.mapInArrow(_learn, "host string, wrapper string").groupBy("host")
            .applyInPandas(_join_wrappers, "host string, wrapper string, paths array<array<string>>, layout array<string>, template array<long>"))


def host_of(url: str):
    return F.lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def _texts(html: pd.Series, paths: pd.Series, layout: pd.Series, template: pd.Series) -> pd.Series:
    return pd.Series([article_text(parse(h or ""), [list(path) for path in p] if p is not None else [[]],
                                   *(set(own) if own is not None else () for own in (l, t)))
                      for h, p, l, t in zip(html, paths, layout, template)], dtype=object)


def extract_articles(pages: DataFrame, *, url: str = "url", html: str = "html") -> DataFrame:
    """Each row of `pages` in a struct `page`, with the main text of its html.

    Repeated rows each have their text, and no pages give no rows. A null or empty html has an empty text. Pages without a host form a group of
    their own. A page that lacks the template's article part gives all its text
    that isn't set aside. Texts stay whole.
    """
    # Written first, so that Spark knows its size: a small table is broadcast and the pages stay where they are.
    paths = stored(learn_wrappers(pages, url=url, html=html).drop("wrapper"), "wrappers")
    return (pages.select(F.struct("*").alias("page"), host_of(url).alias("host")).join(paths, "host", "left")
            .select("page", F.pandas_udf(_texts, "string")(F.col(f"page.`{html}`"), "paths", "layout", "template").alias("text")))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return (extract_articles(table(spark, tables_dir, "pages"))
            .select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars")))
