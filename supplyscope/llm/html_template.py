"""Main text of web pages, from the template that pages of a host share.

A page is a sequence of tokens: its elements, by their path, and its runs of
text. Tokens that occur equally often on the same pages of a host have equal
occurrence vectors and form a class. Classes of several tokens on several pages
come from the template, not from chance. An element whose enclosing elements
all belong to such classes too is nested in the template, and the text between
template tokens fills its slots. The slot with most text of its own holds the
host's articles. Text is part of the template only when most of the host's
different pages have it, so an article that stands on several pages stays.

Occurrence vectors are compared by a hash that Spark sums up page by page, so a
host may hold any number of pages.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyscope.llm.batches import stored, texts

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|textarea|title|select|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/][^>]*>",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_NAME = re.compile(r"[A-Z]?[a-z]+")
#: Elements that do not end a block of text.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that hold blocks; together they make up the path of a text.
_CONTAINERS = frozenset(
    "html head body div section article main aside nav header footer form ul ol dl table td figure fieldset dialog menu details center blockquote".split()
)
_MAIN = frozenset(["article", "main"])
_APART = frozenset("head nav aside footer form dialog menu".split())
#: Words in a class, id or role that name something other than the article.
_APART_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog disqus "
    "footer masthead menu modal nav navbar navigation newsletter notice notices popup promo promoted related replies reply respond search share sharing "
    "sidebar signup social sponsor sponsored subscribe widget widgets".split()
)
#: Words that say nothing about what an element holds, as in site-footer or comment-list.
_SHAPE_NAMES = frozenset("area bar block body box container content entry inner item left links list main page post primary right section secondary site title top wrap wrapper".split())
#: Text on fewer different pages of a host is never taken for its template's.
LEAST_PAGES = 3


class Run(NamedTuple):
    """A stretch of text between two tags.

    `apart` says that its elements hold no article by their kind, `named` that
    they hold none by their class, id or role.
    """

    path: str
    apart: bool
    named: bool
    main: bool
    text: str


def _names(attributes: str) -> list[list[str]]:
    """The words of each class, id and role."""
    found = [name for m in _ATTRIBUTE.finditer(attributes) for name in m[2].strip("\"'").split()]
    return [[w.lower() for w in _NAME.findall(name)] for name in found]


def _sets_apart(names: list[list[str]]) -> bool:
    """Whether one whole name means something other than the article: site-footer does, has-sidebar doesn't."""
    return any(not _APART_NAMES.isdisjoint(words) and _APART_NAMES.union(_SHAPE_NAMES).issuperset(words) for words in names)


def read_runs(page: str) -> list[Run]:
    """The texts of a page in order, each with the path of elements around it.

    Character references are decoded. A run that begins a new block starts with
    a space. Scripts, styles and comments in the markup are left out.
    """
    runs = []
    stack = [("", "", False, False, False)]  # element, path, apart, named, main
    place, gap = 0, ""
    for tag in _TAG.finditer(page):
        if tag.start() > place:
            runs.append(Run(*stack[-1][1:], gap + html.unescape(page[place : tag.start()])))
            gap = ""
        place = tag.end()
        name = (tag[3] or "").lower()
        if name in _INLINE:
            continue
        gap = " " if name else gap
        if name not in _CONTAINERS:
            continue
        if tag[2]:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == name), 0)
            if depth:
                del stack[depth:]
        elif not tag[4].endswith("/"):
            _, path, apart, named, main = stack[-1]
            names = _names(tag[4]) if tag[4] else []
            labels = [word for words in names for word in words]
            apart = apart or name in _APART or (name == "header" and not main)
            named = named or (name not in ("html", "body", "main") and _sets_apart(names))
            stack.append((name, f"{path}/{'.'.join([name, *labels])}", apart, named, main or name in _MAIN or ["main"] in names))
    if place < len(page):
        runs.append(Run(*stack[-1][1:], gap + html.unescape(page[place:])))
    return runs


def _token(*parts: str) -> int:
    return xxhash.xxh3_64_intdigest("\0".join(parts)) - (1 << 63)


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's distinct tokens with their number of occurrences, and a hash of its text.

    An element has a null text size; a text has its path's token as parent. The
    page itself is an element without path.
    """
    for batch in batches:
        content, places, rows = [], [0], []
        for page in texts(batch.column("html")):
            counts: Counter[tuple[str, str, int]] = Counter()
            found = []
            for run in read_runs(page):
                if run.apart or run.named:
                    continue
                text = " ".join(run.text.split())
                found.append(text)
                counts[(run.path, text, len(text))] += bool(text)
                path = run.path
                while path:
                    counts[(path, "", 0)] += 1
                    path = path.rpartition("/")[0]
            counts[("", "", 0)] = 1
            content.append(_token(" ".join(filter(None, found))))
            rows += [(path, _token(path, text), size, n) for (path, text, size), n in counts.items() if n]
            places.append(len(rows))
        columns = zip(*rows, strict=True) if rows else ((),) * 4
        kinds = {"path": pa.string(), "token": pa.int64(), "size": pa.int64(), "n": pa.int64()}
        tokens = pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds.values(), strict=True)], names=list(kinds))
        yield pa.RecordBatch.from_arrays(
            [batch.column("host"), pa.array(content, pa.int64()), pa.ListArray.from_arrays(pa.array(places, pa.int32()), tokens)],
            names=["host", "page", "tokens"],
        )


def deduce_templates(pages: DataFrame) -> DataFrame:
    """For each host the template's slot for articles and its fixed texts: host, slot, fixed.

    `pages` has columns host and html. Pages with equal text count once. Hosts
    whose pages share no template are left out.
    """
    different = pages.mapInArrow(_tokens, "host string, page long, tokens array<struct<path: string, token: long, size: long, n: long>>")
    tokens = different.dropDuplicates(["host", "page"]).select("host", "page", F.inline("tokens"))
    vectors = tokens.groupBy("host", "path", "token", "size").agg(
        F.count("*").alias("pages"), F.sum("n").alias("uses"), F.bit_xor(F.xxhash64("page", "n")).alias("vector")
    )
    vectors = stored(vectors, "occurrence-vectors")
    alike = vectors.where("pages > 1").groupBy("host", "pages", "vector").agg(F.count("*").alias("members")).where("members > 1")
    of_host = vectors.where("path = '' and size = 0").select("host", F.col("pages").alias("host_pages"))
    template = vectors.join(alike.drop("members"), ["host", "pages", "vector"], "left_semi").join(of_host, "host")
    common = (F.col("pages") >= LEAST_PAGES) & (2 * F.col("pages") > F.col("host_pages"))
    template = stored(template.where((F.col("size") == 0) | common), "template-tokens")
    elements = template.where("size = 0 and path != ''").select("host", "path", "pages")
    above = elements.select("host", F.col("path").alias("parent"), F.col("pages").alias("parent_pages"))
    # An element is nested when the one around it is in the template, on at least its pages.
    nested = elements.withColumn("parent", F.regexp_replace("path", "/[^/]*$", "")).join(above, ["host", "parent"], "left")
    nested = nested.where("parent = '' or parent_pages >= pages").select("host", "path")
    own = vectors.where("size > 0").join(template.select("host", "token"), ["host", "token"], "left_anti")
    filled = own.groupBy("host", "path").agg(F.sum(F.col("size") * F.col("uses")).alias("filled"))
    slots = filled.join(nested, ["host", "path"]).groupBy("host").agg(F.max_by("path", F.struct("filled", "path")).alias("slot"))
    fixed = template.where("size > 0").groupBy("host").agg(F.collect_set("token").alias("fixed"))
    return slots.join(fixed, "host", "full")


def main_text(page: str, slot: str | None = None, fixed: frozenset[int] = frozenset()) -> str:
    """The article of a page as one line of text.

    The host's fixed texts are left out everywhere. Of the rest that is what
    stands in its article or main element; without one, what fills the host's
    slot; without that, all text that no element sets apart. Names of elements
    don't count on a page that would have no text because of them.
    """
    runs = [r for r in read_runs(page) if not r.apart]
    if any(r.text.strip() for r in runs if not r.named):
        runs = [r for r in runs if not r.named]
    else:
        runs = [r for r in runs if r.main]
    if fixed:
        # A space stays, as the text could part two others.
        runs = [r._replace(text=" ") if _token(r.path, " ".join(r.text.split())) in fixed else r for r in runs]
    found = [r for r in runs if r.main]
    if not any(r.text.strip() for r in found):
        inside = [r for r in runs if slot and f"{r.path}/".startswith(f"{slot}/")]
        found = inside if any(r.text.strip() for r in inside) else runs
    return " ".join("".join(r.text for r in found).split())


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = (batch.column("slot").to_pylist(), batch.column("fixed").to_pylist())
        found = [main_text(page, slot, frozenset(fixed or ())) for page, slot, fixed in zip(texts(batch.column("html")), *columns, strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())],
            names=["page_id", "url", "text", "n_chars"],
        )


def extract_articles(pages: DataFrame, parts: int = 32) -> DataFrame:
    """Extract the main text of every page.

    `pages` has columns page_id, url and html; others are ignored. Menus,
    headers, footers, sidebars, notices, adverts, forms and reader comments are
    left out, white space becomes single spaces. Returns for each row page_id,
    url, text (empty if there is none, or html is null) and n_chars. Pages
    without url are taken as of one host. A large host's pages are dealt to
    `parts` tasks when the templates are too many to be sent to all.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", "^(?:[a-zA-Z]+:)?//([^/?#]*)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", "html").withColumn("host", host)
    templates = stored(deduce_templates(pages.select("host", "html")), "templates")
    spread = templates.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    dealt = pages.withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.lit(parts)).cast("int"))
    return (
        dealt.join(spread, ["host", "part"], "left")
        .select("page_id", "url", "html", "slot", "fixed")
        .mapInArrow(_extract, "page_id long, url string, text string, n_chars long")
    )
