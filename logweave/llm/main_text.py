"""Main text of web pages: markup rules, then text that repeats across a host's pages.

Menus, headers, footers, sidebars, notices, adverts, forms, comments, scripts and
styles are recognised by their tags, roles, classes and ids. A class tells only as
a whole (``site-footer``, but not ``has-sidebar``), an id only on a container, as
headings and the sections of an article carry ids as link targets. Text inside an
``article`` (or ``main``) element is the main text. On pages without one, every
other block is a suspect, and boilerplate is what repeats across the pages of a host.

Repeats are found in a suffix array of each host's pages: all suffixes of their text, sorted by
their leading ``REPEAT`` words, so that repeated stretches become neighbours. Spark sorts it by ranges
over all tasks, however large a host or common a passage is. Stretches that a notable share
of the host's pages hold are removed and the runs between them stay. Pages with the same
text count once, so copies under several addresses keep it, and so does an article that an index page quotes.

Inside articles the markup decides what is doubtful: their sentences are never
cut, so only the suffixes that begin with a block enter the array, each up to the end of its block. A
whole block that nearly all pages of a host repeat within their articles (a call to
subscribe, say) is boilerplate there too.

Null, empty and text-free pages give an empty text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.json import let
from logweave.llm.keys import stored, table
from logweave.operators.relational import bounded_broadcast

REPEAT = 8  # words of the shortest stretch that counts as repeated
LONG_REPEAT = 16  # words from which on a stretch goes wherever it stands; shorter ones only as whole blocks
LEAST_PAGES, PAGE_SHARE = 3, 0.05  # distinct pages of a host that must hold a stretch (all, if it has fewer)
ARTICLE_PAGES, ARTICLE_SHARE = 10, 0.8  # distinct articles of a host that must hold a block

STRETCH = ["host", "sure", "leading", "block"]  # equal for suffixes that begin with the same stretch
ORDER = [*STRETCH, "text_key"]  # of the suffix array

# Quotes hold a value only after an equals sign, and a new tag ends one that was never closed.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^<>]*>|<(/?)([a-zA-Z][^\s/<>]*)
                        ((?:[^<>=]|=\s*(?:"[^"]*"|'[^']*'|[^\s"'<>][^\s<>]*)?)*+)>""", re.S | re.X)
_ATTRIBUTE = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_RAW = frozenset("script style noscript template svg iframe textarea title object".split())
_DROPPED = _RAW | frozenset("head nav header footer aside button select dialog menu".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big br cite code data dfn em font i img ins kbd label mark q s samp small span "
                    "strike strong sub sup time tt u var wbr del input math mi mn mo ms mtext mrow mfrac msqrt mroot msub "
                    "msup msubsup munder mover munderover mstyle mspace mfenced semantics".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Headings over what readers wrote, with or without their number.
_REMARKS = re.compile(r"\W*\d*\s*(?:comments?|replies|responses|kommentare?|commentaires?|comentarios?)\W*\d*\W*", re.I)
_NOT_TEXT = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent notice popup modal "
    "nav navbar navigation menu breadcrumb breadcrumbs sidebar side widget footer header masthead comment comments "
    "disqus respond related recommended share sharing social newsletter subscribe search contentinfo "
    "complementary".split())
# Words that say where or how large such an element is, as in site-footer or cookie-bar.
_PLACE = frozenset("area bar block bottom box buttons container global inner left links list main mobile outer page posts "
                   "primary right secondary section site slot sticky top unit wrap wrapper".split())
_CONTAINERS = frozenset("div ul ol table td".split())

# Start tags that end an open element whose end tag is optional, and the elements they do not look beyond.
_ENDS_P = frozenset("address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer "
                    "form h1 h2 h3 h4 h5 h6 header hr li dt dd main menu nav ol p pre section table ul".split())
_ENDED = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr",),
          "tbody": ("thead", "tbody"), "tfoot": ("thead", "tbody")}
_BOUNDS = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "td": ("table", "tr"), "th": ("table", "tr")}
_SPACE = re.compile(r"\s+")


def _tells(token: str) -> bool:
    """Whether a whole class, id or role names something that is not text."""
    parts = re.split(r"[-_]+", token.lower())
    return not _NOT_TEXT.isdisjoint(parts) and all(part in _NOT_TEXT or part in _PLACE for part in parts)


def _unwanted(name: str, attributes: str, is_open: Counter[str], in_article: bool) -> bool:
    if name == "header" and in_article:  # it holds the title
        return False
    if name in _DROPPED or name == "form" and in_article or name == "label" and is_open["form"]:
        return True  # outside an article, a form may be wrapped around the whole page
    if name in ("html", "body", "article", "main") or not attributes or is_open["pre"] or is_open["code"]:
        return False
    return any(_tells(token) for kind, *values in _ATTRIBUTE.findall(attributes)
               if kind.lower() != "id" or name in _CONTAINERS or name == "section" and not in_article
               for token in " ".join(values).split())


def _ended_by(name: str, open_tags: list[str], is_open: Counter[str]) -> int | None:
    """Depth of the outermost open element that a start tag ends, if any."""
    depth = None
    for ended, bounds in ((("p",) if name in _ENDS_P else (), ("table", "td", "th", "button", "object")),
                          (_ENDED.get(name, ()), _BOUNDS.get(name, ("table",)))):
        for at in range(len(open_tags) - 1, -1, -1) if any(is_open[tag] for tag in ended) else ():
            if open_tags[at] in ended:
                depth = at if depth is None else min(at, depth)
                break
            if open_tags[at] in bounds:
                break
    return depth


def blocks(page: str) -> tuple[list[str], bool]:
    """The text blocks left after the markup rules, and whether they come from an article."""
    inside, anywhere, wrapped, current = [], [], [], []
    open_tags: list[str] = []
    is_open: Counter[str] = Counter()
    dropped_at = article_at = None  # depth at which the element that drops or holds the text opened
    around = None  # depth of an unwanted element around the open article
    remarks_at = None  # depth of the element that holds readers' remarks
    at, raw = 0, None
    has_article, n_wrapped = False, 0

    def close_block() -> str:
        text = _SPACE.sub(" ", html.unescape("".join(current))).strip()
        current.clear()
        if text and around is not None:
            wrapped.append(text)
        elif text:
            anywhere.append(text)
            if article_at is not None:
                inside.append(text)
        return text

    def close_tags(depth: int) -> None:
        nonlocal dropped_at, article_at, around
        for _ in range(len(open_tags) - depth):
            is_open[open_tags.pop()] -= 1
        dropped_at = None if dropped_at is not None and depth <= dropped_at else dropped_at
        if article_at is not None and depth <= article_at:
            dropped_at = around if around is not None and depth > around else dropped_at
            article_at = around = None

    while True:
        if raw:  # nothing but its end tag counts inside a script or the like
            end = re.compile(rf"</{re.escape(raw)}\s*>", re.I).search(page, at)
            at, raw = (end.end() if end else len(page)), None
        token = _TOKEN.search(page, at)
        if dropped_at is None:
            current.append(page[at:token.start() if token else len(page)])
        if token is None:
            break
        at = token.end()
        if token[2] is None:
            continue
        name = token[2].lower()
        if name not in _INLINE:
            text = close_block()
            if (token[1] and name in _HEADINGS and has_article and article_at is None and dropped_at is None
                    and _REMARKS.fullmatch(text)):
                dropped_at = remarks_at = max(0, len(open_tags) - 2)  # up to the end of what the heading stands in
        elif name == "br":
            current.append(" ")
        if token[1]:
            if is_open[name]:
                close_tags(next(at for at in range(len(open_tags) - 1, -1, -1) if open_tags[at] == name))
            continue
        ended = _ended_by(name, open_tags, is_open)
        if ended is not None:
            close_tags(ended)
        if name in _RAW:
            raw = name
        elif name not in _VOID and not token[3].endswith("/"):
            if article_at is None and name in ("article", "main") and (remarks_at is None or dropped_at != remarks_at):
                # A page's main element is its text whatever stands around it; an article may be a comment or a teaser.
                if dropped_at is not None and name == "article":
                    around, n_wrapped = dropped_at, n_wrapped + 1
                else:
                    has_article = True
                article_at, dropped_at = len(open_tags), None
            elif dropped_at is None and _unwanted(name, token[3], is_open, article_at is not None):
                dropped_at = len(open_tags)
            open_tags.append(name)
            is_open[name] += 1
    close_block()
    if has_article:
        return inside, True
    # The only article of a page is its text, even inside an element that looks unwanted.
    if n_wrapped == 1 and sum(map(len, wrapped)) > sum(map(len, anywhere)):
        return wrapped, True
    return anywhere, False


def _extract(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [blocks(page) if isinstance(page, str) else ([], True) for page in batch]
        yield pd.DataFrame({"blocks": [f[0] for f in found], "sure": [f[1] for f in found]})


def _distinct(texts: DataFrame) -> DataFrame:
    """The first row (by the number ``row``) of every ``text_key``; only texts with copies are looked up, the others stay in place."""
    copied = texts.groupBy("text_key").agg(F.min("row").alias("_first"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    return texts.join(bounded_broadcast(copied), "text_key", "left").where("_first is null or row = _first").drop("_first", "row")


def suffix_array(texts: DataFrame) -> DataFrame:
    """The suffixes of ``texts`` (row, host, sure, text_key, blocks), sorted within and across partitions.

    ``leading`` holds a suffix's first ``REPEAT`` words and ``at`` the word it starts with. In articles (``sure``)
    suffixes are blocks: ``at`` counts these, and the hash ``block`` tells apart those that begin alike.
    """
    return _suffixes(texts).repartitionByRange(*ORDER).sortWithinPartitions(*ORDER, "at")


def _suffixes(texts: DataFrame) -> DataFrame:
    """The same in no order; texts that are there several times count once."""
    def leading(stream: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(stream) - REPEAT + 1)
        return F.when(F.size(stream) >= REPEAT, F.transform(
            starts, lambda at: F.array_join(F.slice(stream, at, F.lit(REPEAT)), " ")))

    anywhere = _distinct(texts.where(~F.col("sure")).select("row", "host", "sure", "text_key", "blocks")).select(
        "host", "sure", "text_key", F.posexplode(let(F.split(F.array_join("blocks", " "), " "), leading)).alias("at", "leading"),
        F.lit(0).cast("long").alias("block"))
    starts = F.transform(F.array_distinct("blocks"), lambda block: F.struct(
        F.substring_index(block, " ", REPEAT).alias("leading"), F.xxhash64(block).alias("block")))
    whole = _distinct(texts.where("sure").select("row", "host", "sure", "text_key", starts.alias("starts"))).select(
        "host", "sure", "text_key", F.posexplode("starts").alias("at", "start"))
    return anywhere.unionByName(whole.select("host", "sure", "text_key", "at", "start.*"))


def _shared_by_neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Stretches that neighbours in a sorted part of the array begin with, and how many pages these are from.

    The first and last stretch of a batch may go on in another one, so they are given even for a single page.
    """
    before = None
    for batch in batches:
        if batch.empty:
            continue
        rows = batch[ORDER]
        above = rows.shift()
        if before is not None:
            above.iloc[0] = before
        before = rows.iloc[-1].tolist()
        alike = rows.eq(above)
        starts = ~alike[STRETCH].all(axis=1)
        starts.iloc[0] = True
        pages = (~alike.all(axis=1)).groupby(starts.cumsum()).sum().to_numpy()
        found = rows.loc[starts, STRETCH].assign(n=pages)
        edge = np.isin(np.arange(len(found)), (0, len(found) - 1))
        yield found[edge | (pages > 1)]


def _repeated_words(sizes: list[int], starts: np.ndarray) -> np.ndarray:
    """Which words go from blocks of the given sizes, when repeated stretches start at the given words."""
    ends = np.cumsum(sizes)
    covered = np.zeros(ends[-1] + 2, dtype=np.int8)
    for k in range(REPEAT):
        covered[starts + k + 1] = 1
    change = np.flatnonzero(np.diff(covered))
    gone = covered[1:-1].astype(bool)
    for a, b in zip(change[::2], change[1::2]):
        if b - a < LONG_REPEAT:
            first, last = np.searchsorted(ends - sizes, a), np.searchsorted(ends, b, side="right")
            gone[a:b] = False
            if first < last:
                gone[ends[first] - sizes[first]:ends[last - 1]] = True
    return gone


def _unique_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
    """Blocks without the repeated stretches that start at the given words."""
    for own, shared in batches:
        out = []
        for parts, starts in zip(own, shared):
            if starts is not None and len(starts):
                tokens = [part.split(" ") for part in parts]
                kept = iter(~_repeated_words([len(part) for part in tokens], np.asarray(starts)))
                left = [" ".join([t for t in part if next(kept)]) for part in tokens]
                parts = [part for part in left if part]
            out.append("\n".join(parts))
        yield pd.Series(out, dtype=object)


def _repeated_stretches(texts: DataFrame) -> DataFrame:
    """host, sure, leading, block: what so many of a host's ``texts`` repeat that it is boilerplate."""
    shared = suffix_array(texts).select(*ORDER).mapInPandas(
        _shared_by_neighbours, "host string, sure boolean, leading string, block long, n long")
    held = shared.groupBy(*STRETCH).agg(F.sum("n").alias("n")).where("n > 1")
    hosts = (texts.where(F.size("blocks") > 0).select("host", "sure", "text_key").distinct()
             .groupBy("host", "sure").agg(F.count("*").alias("pages")))
    least = F.when(F.col("sure"), F.greatest(F.lit(ARTICLE_PAGES), ARTICLE_SHARE * F.col("pages"))).otherwise(
        F.greatest(F.least(F.lit(LEAST_PAGES), "pages"), PAGE_SHARE * F.col("pages")))
    return held.join(hosts, ["host", "sure"]).where(F.col("n") >= least).select(*STRETCH)


def _without_repeated_blocks(articles: DataFrame, repeats: DataFrame) -> DataFrame:
    """``articles`` (host, blocks and more) without the blocks among the ``repeats`` of their host."""
    repeated = repeats.groupBy("host").agg(F.collect_list("block").alias("repeated"))  # no longer than a page has blocks
    kept = F.filter("blocks", lambda block: ~F.array_contains("repeated", F.xxhash64(block)))
    return articles.join(bounded_broadcast(repeated), "host", "left").withColumn(
        "blocks", F.when(F.col("repeated").isNull(), F.col("blocks")).otherwise(kept))


def main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """One row per row of ``pages``: page_id, url and ``text``."""
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)", 1))
    found = F.pandas_udf(_extract, "blocks array<string>, sure boolean")(F.col(page))
    cut = stored(pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), host.alias("host"),
                              found.alias("found"))
                 .select("page_id", "url", "host", "found.*", F.monotonically_increasing_id().alias("row"))
                 .withColumn("text_key", F.xxhash64("host", "sure", "blocks")), "page_blocks")
    shared = stored(_repeated_stretches(cut), "page_repeats")
    stretch = F.xxhash64("host", "leading").alias("stretch")
    repeats = (_suffixes(cut.where(~F.col("sure"))).select("text_key", "at", stretch)
               .join(bounded_broadcast(shared.where(~F.col("sure")).select(stretch)), "stretch")
               .groupBy("text_key").agg(F.collect_list("at").alias("repeats")))
    text = F.pandas_udf(_unique_runs, "string")("blocks", "repeats")
    searched = cut.where(~F.col("sure")).join(repeats, "text_key", "left").select("page_id", "url", text.alias("text"))
    articles = _without_repeated_blocks(cut.where("sure"), shared.where("sure"))
    return searched.unionByName(articles.select("page_id", "url", F.array_join("blocks", "\n").alias("text")))


def main_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every stored page."""
    pages = table(spark, folder, "pages", ["page_id", "url", "html"])
    return main_text(pages).select("*", F.length("text").cast("long").alias("n_chars"))
