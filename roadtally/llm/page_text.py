"""The article text of web pages, by deducing the template of each host.

Pages of one host share a template. Its tokens - tags and constant texts - occur
together: over the host's pages they have equal occurrence vectors and so fall
into one equivalence class. Tokens that stand once in nearly every page form the
template. What remains between them are slots, and the slots of the article are
the text. Menus, adverts and other furniture among the slots are told by their
tags, or by names that the host uses again and again.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.llm.batches import in_text_batches
from roadtally.session import new_work_dir

# A host needs this many pages for a template, and a token this share of them.
LEAST_PAGES, LEAST_SHARE = 8, 0.8
# The name of an element counts if this share of the host's pages have such an element.
NAMED_SHARE = 0.2

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <svg\b(?:[^>"']++|"[^"]*+"|'[^']*+')*+(?<=/)>
    | <(?P<raw>script|style|title|noscript|template|textarea|svg|iframe|object|select)\b[^>]*>
      .*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<close>/?)(?P<name>[a-z][a-z0-9:-]*)
      (?P<more>(?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*)>
    | <[!?][^>]*>""", re.S | re.I | re.X)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre "
    "section summary table tbody td tfoot th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements, and words in an element's class, id or role, that hold no article text.
FURNITURE_TAGS = frozenset("nav aside footer form menu button dialog".split())
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment "
    "comments complementary contentinfo cookie cookies consent disqus footer form menu modal nav "
    "navbar navigation newsletter notice notices pagination popup promo promotion related replies "
    "reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget"
    .split())
HEADER_NAMES = frozenset("header masthead topbar".split())
ARTICLE_TAGS = frozenset(["article", "main"])
ARTICLE_NAMES = frozenset("article main".split())
COMMENT_NAMES = frozenset("comment comments reply".split())


class Token(NamedTuple):
    """A tag or a text. ``mark`` identifies it within a template."""

    kind: str  # "open", "close" or "text"
    name: str
    names: frozenset[str]
    text: str
    mark: str


def page_tokens(page: str) -> list[Token]:
    """Tags and texts in order, without comments, scripts, styles and the title."""
    found, at = [], 0

    def text(value: str) -> None:
        if value:
            plain = " ".join(value.split())
            found.append(Token("text", "", frozenset(), value, f"text {plain}" if plain else ""))

    for m in _TOKEN.finditer(page):
        text(page[at:m.start()])
        at = m.end()
        if m["name"]:
            name = m["name"].lower()
            names = " ".join(v.strip("\"'") for v in _NAMES.findall(m["more"])).lower()
            words = frozenset(re.findall("[a-z]+", names))
            kind = "close" if m["close"] else "open"
            found.append(Token(kind, name, words, "", f"{kind} {name} {names}"))
        else:
            text(" " if m["raw"] and m["raw"].lower() not in ("script", "style") else "")
    text(page[at:])
    return found


def _ends(tokens: list[Token], template: frozenset[int]) -> dict[int, int]:
    """Where each element ends: at its own closing tag, or, if that is missing,
    at the next tag that belongs to the template."""
    ends, waiting = {}, {}
    for i, t in enumerate(tokens):
        if t.kind == "open" and t.name not in VOID:
            waiting.setdefault(t.name, []).append(i)
        elif t.kind == "close" and waiting.get(t.name):
            ends[waiting[t.name].pop()] = i
    fixed = [i for i, t in enumerate(tokens) if t.kind != "text" and _digest(t.mark) in template]
    for left in waiting.values():
        for i in left:
            after = np.searchsorted(fixed, i, side="right")
            ends[i] = fixed[after] if after < len(fixed) else i
    return ends


def _digest(mark: str) -> int:
    """A hash that is the same in every process."""
    return int.from_bytes(hashlib.blake2b(mark.encode(), digest_size=8).digest(), "little") >> 1


def _around_article(tokens: list[Token], ends: dict[int, int]) -> tuple[int, int]:
    """Where the page's article begins and ends: its longest article element, or
    the main element if most of the text there lies outside of that."""
    sizes = np.cumsum([0, *[len(t.text) for t in tokens]])
    longest = {"article": (0, -1, -1), "main": (0, -1, -1)}
    for i, end in ends.items():
        t = tokens[i]
        if t.name in ARTICLE_TAGS and not t.names & COMMENT_NAMES:
            longest[t.name] = max(longest[t.name], (int(sizes[end] - sizes[i]), i, end))
    article, main = longest["article"], longest["main"]
    return (main if main[0] > 2 * article[0] else article)[1:]


def article_text(page: str, template: frozenset[int] = frozenset(),
                 named: frozenset[int] | None = None) -> str:
    """The blocks of a page's article, joined by line breaks.

    Blocks that hold only texts of the template are left out. A page without an
    article element is read as a whole, so that its slots remain. ``named`` are
    the opening tags whose names tell furniture; without it, all names count. An
    element around the whole article is never furniture by its name.
    """
    tokens = page_tokens(page)
    ends = _ends(tokens, template)
    first, last = _around_article(tokens, ends)
    skip = np.zeros(len(tokens) + 1, bool)
    main = np.zeros(len(tokens) + 1, bool)
    for i, t in enumerate(tokens):
        if t.kind != "open" or i not in ends or skip[i]:
            continue
        around = i <= first and last <= ends[i]
        telling = t.names if named is None or _digest(t.mark) in named else frozenset()
        if (t.name in FURNITURE_TAGS and not (around and t.name == "form")) or (
                t.name not in ("html", "body", *ARTICLE_TAGS) and not around
                and telling & FURNITURE_NAMES) or (t.name == "article" and t.names & COMMENT_NAMES):
            skip[i:ends[i] + 1] = True
        elif t.name in ARTICLE_TAGS or (t.names & ARTICLE_NAMES and t.name == "div"):
            main[i:ends[i] + 1] = True
        elif not main[i] and not around and t.name not in ("html", "body") and (
                t.name == "header" or telling & HEADER_NAMES):
            skip[i:ends[i] + 1] = True
    if not (main & ~skip).any():
        main[:] = True
    blocks, parts, own = [], [], []

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text and (not template or any(_digest(mark) not in template for mark in own)):
            blocks.append(text)
        parts.clear()
        own.clear()

    for i, t in enumerate(tokens):
        if t.kind != "text":
            if t.name in BLOCKS:
                close()
            elif t.name == "br":
                parts.append(" ")
        elif main[i] and not skip[i]:
            parts.append(t.text)
            if t.mark:
                own.append(t.mark)
    close()
    return "\n".join(blocks)


def _host(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z]+://([^/?#]*)", 1))


def deduce_templates(pages: DataFrame, least_pages: int = LEAST_PAGES,
                     least_share: float = LEAST_SHARE) -> DataFrame:
    """The template of each host, from rows (host, page_key, html): host, marks, named.

    A token's occurrence vector is kept as one number, the combined hashes of
    the pages it stands in, so counting needs one small row per token. A class
    is valid if its tokens stand once in each of enough pages and more than one
    token shares the vector. ``named`` are opening tags with names of furniture
    that enough of the pages have.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: dict[tuple[str, int], list[int]] = {}
            for host, key, page in zip(batch["host"], batch["page_key"], batch["html"],
                                       strict=True):
                marks: dict[int, int] = {0: 1}
                telling = set()
                for t in page_tokens(page):
                    if t.mark:
                        mark = _digest(t.mark)
                        marks[mark] = marks.get(mark, 0) + 1
                        if t.kind == "open" and t.names & (FURNITURE_NAMES | HEADER_NAMES):
                            telling.add(mark)
                for mark, n in marks.items():
                    row = found.setdefault((host, mark), [0, 0, 0, mark in telling])
                    row[0] += 1
                    row[1] ^= int(key) * (2 * n + 1) & 0x7FFFFFFFFFFFFFFF
                    row[2] = max(row[2], n)
            yield pd.DataFrame([(h, m, *r) for (h, m), r in found.items()],
                               columns=["host", "mark", "pages", "vector", "most", "named"])

    tokens = (pages.mapInPandas(count, "host string, mark long, pages long, vector long, most long, "
                                       "named boolean")
              .groupBy("host", "mark").agg(F.sum("pages").alias("pages"),
                                           F.bit_xor("vector").alias("vector"),
                                           F.max("most").alias("most"),
                                           F.max("named").alias("named")))
    totals = tokens.where("mark = 0").select("host", F.col("pages").alias("all_pages"))
    known = (tokens.where("mark != 0 AND (named OR (most = 1 AND pages > 1))").join(totals, "host")
             .where(F.col("all_pages") >= least_pages)
             .withColumn("usual", (F.col("most") == 1)
                         & (F.col("pages") >= least_share * F.col("all_pages")))
             .withColumn("named", F.col("named")
                         & (F.col("pages") >= NAMED_SHARE * F.col("all_pages"))))
    classes = known.groupBy("host", "vector").agg(
        F.collect_list(F.when(F.col("usual"), F.col("mark"))).alias("marks"),
        F.collect_list(F.when(F.col("named"), F.col("mark"))).alias("named"))
    valid = F.when(F.size("marks") > 1, F.col("marks")).otherwise(F.array().cast("array<bigint>"))
    return classes.groupBy("host").agg(F.flatten(F.collect_list(valid)).alias("marks"),
                                       F.flatten(F.collect_list("named")).alias("named"))


def extract_articles(spark: SparkSession, pages: DataFrame, id_column: str = "page_id",
                     url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``pages`` with the article's text in ``text`` (empty if there is none).

    Null pages count as empty and null addresses as one host. Hosts with few
    pages have no template, and their pages are read by tags and names alone.
    """
    page = F.coalesce(F.col(html_column), F.lit(""))
    path = new_work_dir(spark, "page-templates")
    deduce_templates(in_text_batches(pages).select(
        _host(F.col(url_column)).alias("host"), F.xxhash64(F.col(id_column), page).alias("page_key"),
        page.alias("html"))).write.parquet(path)
    templates = spark.read.parquet(path).select(
        F.col("host").alias("_host"), F.struct("marks", "named").alias("_template"))

    @F.pandas_udf("string")
    def extract(sources: pd.Series, marks: pd.Series, named: pd.Series) -> pd.Series:
        known: dict[bytes, frozenset[int]] = {}

        def as_set(own: np.ndarray) -> frozenset[int]:
            key = np.asarray(own, np.int64).tobytes()
            if key not in known:
                known[key] = frozenset(np.frombuffer(key, np.int64).tolist())
            return known[key]

        return pd.Series([article_text(source) if own is None
                          else article_text(source, as_set(own), as_set(names))
                          for source, own, names in zip(sources, marks, named, strict=True)],
                         dtype=object)

    # Otherwise Spark would repeat the extraction for each use of the text.
    once = extract.asNondeterministic()
    return (pages.drop("text").withColumn("_host", _host(F.col(url_column)))
            .join(templates, "_host", "left")
            .withColumn("text", once(page, F.col("_template.marks"), F.col("_template.named")))
            .drop("_host", "_template"))
