"""Near-duplicate documents from weighted minhash signatures.

Documents are sets of five-word shingles. Each shingle owns a region as wide
as its weight (long words tell slightly more than function words), darts thrown by
hashing land in these regions, and every signature coordinate keeps the
earliest dart that falls on it. Two documents agree on a coordinate with a
probability equal to their weighted overlap, and the number of darts depends
on the signature, not on the length of the text. Weights differ so little that
the overlap stays near the plain similarity, and every limit on signatures
follows from the lowest overlap that similar documents can have.

1. Documents with the same shingle set collapse into one class.
2. Signatures are cut into bands. Within a band, classes are grouped by a long
   key and by a short prefix of it; every class is compared with two leaders of
   its long-key group, and these groups' leaders with two leaders of the
   prefix group. Comparisons grow with the number of documents, not with the
   square of a group.
3. Pairs whose signatures agree enough are checked exactly: the Jaccard
   similarity of the shingle sets must reach the threshold.
4. Two contraction steps unite most linked classes. Members of a prefix group
   still apart may be linked without a leader's help, so those outside the
   group's largest component look for partners by their rarest shingles.
5. Connected components of all checked pairs are the duplicate groups.

Words are lower-cased runs of digits, letters and non-ASCII characters. A text
of fewer than five words is one shingle. Documents without words (null or
empty text) duplicate nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm import words
from logweave.llm.components import components, contracted
from logweave.llm.keys import keyed_rows, row_key, stored, table
from logweave.operators.relational import bounded_broadcast

SHINGLE = 5
MIN_SIMILARITY = 0.8
BANDS, PREFIX, LONG = 25, 5, 7  # coordinates in a band's prefix and in its long key
COORDINATES = BANDS * PREFIX
MIN_WEIGHT = 0.9  # of a shingle of short words; one of long words weighs 1
# Overlap of documents at the least similarity if all they share is light and all else heavy: 0.78. Such a pair
# has no band's prefix in common with a chance of 0.0002.
MIN_OVERLAP = MIN_SIMILARITY * MIN_WEIGHT / (MIN_SIMILARITY * MIN_WEIGHT + 1 - MIN_SIMILARITY)
MIN_AGREEMENT = MIN_OVERLAP - 4 * sqrt(MIN_OVERLAP * (1 - MIN_OVERLAP) / COORDINATES)  # four standard errors below
SIZE_STEP = 1.01  # documents whose sizes differ by less are searched together

_UNIT = 1 << 28  # fixed-point time of one row of cells
_NEVER = np.uint64(2**64 - 1)
# Darts in a cell for each 16-bit hash: a Poisson distribution with mean one.
_DARTS = np.searchsorted(np.cumsum(np.exp(-1.0) / np.cumprod([1.0, *range(1, 12)])), (np.arange(65536) + 0.5) / 65536)


def shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingle hashes, their weights, and the index of the text each belongs to; repeats removed."""
    found = words.hash_words(texts, words.ALNUM)
    count = np.diff(found.first)
    text = np.repeat(np.arange(len(texts)), count)
    letters = np.concatenate([[0], np.cumsum(found.sizes)])
    whole = np.flatnonzero(text[SHINGLE - 1:] == text[:len(text) - SHINGLE + 1]) if len(text) >= SHINGLE else text[:0]
    hashes = words.runs(found.hashes, SHINGLE)[whole]
    size = letters[whole + SHINGLE] - letters[whole]
    owner = text[whole]
    short = np.flatnonzero((count > 0) & (count < SHINGLE))
    if len(short):
        own = [words.runs(found.hashes[found.first[i]:found.first[i + 1]], int(count[i]))[0] for i in short]
        hashes = np.concatenate([hashes, np.array(own, dtype=np.uint64)])
        size = np.concatenate([size, letters[found.first[short + 1]] - letters[found.first[short]]])
        owner = np.concatenate([owner, short])
    order = np.lexsort((hashes, owner))
    hashes, size, owner = hashes[order], size[order], owner[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], MIN_WEIGHT + (1 - MIN_WEIGHT) * np.minimum(size[new] / 40.0, 1.0), owner[new]


def signatures(hashes: np.ndarray, weights: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """``COORDINATES`` 16-bit values for each text that owns an element; zeros for the others.

    The plane of weight and time is cut into unit cells. An element's hash
    decides how many darts a cell holds (one on average), where in the cell
    they land and on which coordinate. Darts within the element's weight count;
    the earliest on each coordinate gives its value. Time runs until every
    coordinate of a text has been hit, so short texts simply throw for longer.
    """
    # Time and value of the earliest dart in one number: fixed-point time above 16 bits of value.
    best = np.full(texts * COORDINATES, _NEVER)
    total = np.bincount(owner, weights, minlength=texts)
    until = np.zeros(texts, dtype=np.int64)
    until[total > 0] = _UNIT * COORDINATES * (np.log(COORDINATES) + 1) / total[total > 0]
    thrown = np.zeros(texts, dtype=np.int64)  # rows of cells already thrown
    active = total > 0
    while active.any():
        rows = -(-until // _UNIT) - thrown
        for column in range(int(np.ceil(weights.max()))):
            mine = np.flatnonzero(active[owner] & (weights > column))
            cells = rows[owner[mine]]
            source = np.repeat(mine, cells)
            nth = np.arange(len(source)) - np.repeat(np.cumsum(cells) - cells, cells)
            row = (nth + thrown[owner[source]]).astype(np.uint64)
            cell = words.mix(hashes[source] + np.uint64(column << 48) + row + np.uint64(1))
            darts = _DARTS[cell & np.uint64(0xFFFF)]
            for k in range(int(darts.max(initial=0))):
                some = np.flatnonzero(darts > k)
                dart = words.mix(cell[some] + np.uint64((k + 1) * 0x632BE59BD9B4E019 % 2**64))
                time = (row[some] << np.uint64(28)) + (dart & np.uint64(_UNIT - 1))
                element = source[some]
                across = column + (dart >> np.uint64(44)).astype(np.float64) * 2.0**-20
                hit = np.flatnonzero((across < weights[element]) & (time < until.astype(np.uint64)[owner[element]]))
                dart = words.mix(dart[hit])
                place = (((dart & np.uint64(0xFFFFFFFF)) * np.uint64(COORDINATES)) >> np.uint64(32)).astype(np.int64)
                np.minimum.at(best, owner[element[hit]] * COORDINATES + place,
                              (time[hit] << np.uint64(16)) + (dart >> np.uint64(48)))
        active &= (best.reshape(texts, COORDINATES) == _NEVER).any(axis=1)
        thrown = np.where(active, until // _UNIT, thrown)
        until = np.where(active, until * 2, until)
    return (best & np.uint64(0xFFFF)).astype(np.uint16).reshape(texts, COORDINATES)


_SIGNED = "signature array<smallint>, shingle_set binary"


def _sign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = words.encoded(batch, lower=True)
        signed, sets = [], []
        for part in words.groups(map(len, texts), 1 << 20):
            hashes, weights, owner = shingles(texts[part])
            n = len(texts[part])
            edges = np.searchsorted(owner, np.arange(n + 1))
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(words.mix(hashes + np.uint64(k)), dtype=np.uint64)])
                    for k in (0, 7)]
            both = np.stack([x[edges[1:]] - x[edges[:-1]] for x in sums], axis=1)
            signed += list(signatures(hashes, weights, owner, n).astype(np.int16))
            sets += [both[i].tobytes() if edges[i + 1] > edges[i] else None for i in range(n)]
        yield pd.DataFrame({"signature": signed, "shingle_set": sets})


def _shingle_hashes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in batches:
        out = []
        for text in words.encoded(batch, lower=True):
            out.append(np.unique(shingles([text])[0].astype(np.uint32).view(np.int32)))
        yield pd.Series(out, dtype=object)


def _band_key(band: int, size: int) -> Column:
    """A key of ``size`` coordinates from the start of the band, running on into the next band."""
    places = [(band * PREFIX + k) % COORDINATES for k in range(size)]
    return F.xxhash64(F.lit(band), *[F.col("signature")[p] for p in places])


def _merged(many: DataFrame, others: DataFrame, key: str | Column) -> DataFrame:
    """Inner join that sends neither side to the driver.

    Spark takes exploded rows to be as few as the rows they come from, and would broadcast them.
    """
    return many.hint("merge").join(others, key)


def _with_leaders(members: DataFrame, key: str) -> DataFrame:
    """Pairs of each member with the first and the last node of its group, in an order drawn per group."""
    place = F.struct(F.xxhash64("node", key).alias("place"), F.col("node"))
    leaders = (members.groupBy(key).agg(F.min(place)["node"].alias("first"), F.max(place)["node"].alias("last"))
               .where("first <> last"))
    met = _merged(members, leaders, key)
    return met.select(F.explode(F.array(F.struct(F.col("node").alias("a"), F.col("first").alias("b")),
                                        F.struct(F.col("node").alias("a"), F.col("last").alias("b")))).alias("pair")
                      ).select("pair.*").where("a <> b")


def candidate_pairs(classes: DataFrame) -> DataFrame:
    """Distinct pairs ``a`` > ``b`` of nodes to compare, from columns ``node`` and ``signature``."""
    bands = F.array(*[F.struct(_band_key(b, PREFIX).alias("prefix"), _band_key(b, LONG).alias("long"))
                      for b in range(BANDS)])
    members = classes.select("node", F.explode(bands).alias("band")).select("node", "band.*")
    place = F.struct(F.xxhash64("node", "long").alias("place"), F.col("node"))
    heads = members.groupBy("prefix", "long").agg(F.min(place)["node"].alias("node"))
    pairs = _with_leaders(members, "long").unionByName(_with_leaders(heads, "prefix"))
    return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _shingle_sets(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node`` and its shingles as ``set``, for some nodes of ``texts``."""
    # Sent to every task while they are few enough for the driver, so that the texts need no shuffle.
    some = bounded_broadcast(nodes.distinct())
    return stored(texts.join(some, "node", "left_semi").dropDuplicates(["node"])
                  .select("node", F.pandas_udf(_shingle_hashes, "array<int>")("text").alias("set")), "shingles")


def _similar(x: str, y: str) -> Column:
    shared = F.size(F.array_intersect(x, y))
    return shared >= MIN_SIMILARITY * (F.size(x) + F.size(y) - shared)


def divided_members(classes: DataFrame) -> DataFrame:
    """Nodes that share a band's prefix with a node of another component.

    ``classes`` has columns ``node``, ``component`` and ``signature``. ``apart`` tells whether the
    node lies outside the largest component of one of its prefix groups.
    """
    prefixes = F.array(*[_band_key(b, PREFIX) for b in range(BANDS)])
    keyed = classes.select("node", "component", F.explode(prefixes).alias("prefix"))
    divided = (keyed.groupBy("prefix", "component").agg(F.count("*").alias("n"))
               .groupBy("prefix").agg(F.max(F.struct("n", "component"))["component"].alias("largest"),
                                      F.count("*").alias("components"))
               .where("components > 1").select("prefix", "largest"))
    return stored(_merged(keyed, divided, "prefix").groupBy("node", "component")
                  .agg(F.max(F.col("component") != F.col("largest")).alias("apart")), "divided_groups")


def _size_bin(size: Column) -> Column:
    return F.floor(F.log(size) / log(SIZE_STEP) + 1e-9).cast("int")


def remaining_links(members: DataFrame, texts: DataFrame) -> DataFrame:
    """All similar pairs ``a`` > ``b`` of ``members`` in different components, one of them ``apart``.

    With each document's shingles in one common order, rarest first, the first
    one that two documents share stands at a place k of a document of size m only
    if the m - k shingles from there on can hold all that similar documents must
    share. So a place limits the size of the partner, and documents meet on a
    shingle and on both their sizes. Those with many shingles of their own never
    get to the shingles that a large group has in common.
    """
    sets = _shingle_sets(texts, members.select("node"))
    each = sets.select("node", F.explode("set").alias("shingle"))
    held = each.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    ordered = F.array_sort(F.collect_list(F.struct("n", "shingle")))
    shared = _merged(each, held, "shingle").groupBy("node").agg(ordered.alias("shared"))
    sized = sets.select("node", F.size("set").alias("size")).join(shared, "node").join(members, "node")
    own = F.col("size") - F.size("shared")  # shingles of no other member come first and meet nobody
    looked_at = F.floor((1 - MIN_SIMILARITY) * F.col("size") + 1e-6) + 1 - own
    first = F.slice("shared", 1, F.greatest(looked_at, F.lit(0)).cast("int"))
    placed = sized.select("node", "component", "apart", "size", own.alias("own"), F.posexplode(first).alias("k", "s"))
    left = F.col("size") - F.col("own") - F.col("k")
    most = left * ((1 + MIN_SIMILARITY) / MIN_SIMILARITY) - F.col("size")
    reach = F.least(most, F.col("size") / MIN_SIMILARITY) + 1e-6
    least = F.col("size") * MIN_SIMILARITY - 1e-6
    met = stored(placed.where(reach >= least).select(
        "node", "component", "apart", F.col("s.shingle").alias("shingle"), _size_bin(F.col("size")).alias("bin"),
        F.explode(F.sequence(_size_bin(least), _size_bin(reach))).alias("partner")), "rare_shingles")
    x, y = met.where("apart").alias("x"), met.alias("y")
    pairs = _merged(x, y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.bin") == F.col("y.partner"))
                    & (F.col("x.partner") == F.col("y.bin"))).where("x.component <> y.component")
    pairs = pairs.select(F.greatest("x.node", "y.node").alias("a"), F.least("x.node", "y.node").alias("b")).distinct()
    return _checked(pairs, sets)


def _checked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs`` whose shingle sets are similar enough."""
    return (pairs.join(sets.select(F.col("node").alias("b"), F.col("set").alias("y")), "b")
            .join(sets.select(F.col("node").alias("a"), F.col("set").alias("x")), "a")
            .where(_similar("x", "y")).select("a", "b"))


def similar_pairs(pairs: DataFrame, signed: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of ``pairs`` whose shingle sets are similar enough.

    ``signed`` has ``node`` and ``signature``, ``texts`` has ``node`` and ``text``.
    """
    agreement = F.size(F.filter(F.zip_with("x", "y", lambda x, y: x == y), lambda equal: equal)) / COORDINATES
    close = stored(pairs.join(signed.select(F.col("node").alias("a"), F.col("signature").alias("x")), "a")
                   .join(signed.select(F.col("node").alias("b"), F.col("signature").alias("y")), "b")
                   .where(agreement >= MIN_AGREEMENT).select("a", "b"), "close_pairs")

    return _checked(close, _shingle_sets(texts, close.select(F.explode(F.array("a", "b")).alias("node"))))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``row_key`` of id and text, ``class_id`` and ``class_key``.

    All members of a duplicate group share ``class_id``, the smallest id in the
    group, and ``class_key``, the row key of that document; a document without
    duplicates is its own class.
    """
    signed = stored(docs.select(F.col(doc_id).alias("doc_id"), row_key(doc_id, text).alias("row_key"),
                                F.pandas_udf(_sign, _SIGNED)(F.col(text)).alias("s"))
                    .select("doc_id", "row_key", "s.*"), "signatures")
    same = signed.withColumn("shingle_set", F.coalesce("shingle_set", F.unhex(F.lpad(F.hex("row_key"), 16, "0"))))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key"))
    classes = stored(same.groupBy("shingle_set").agg(first.alias("head"), F.first("signature").alias("signature"))
                     .select("shingle_set", "head", F.col("head.row_key").alias("node"), "signature"), "classes")

    worded = classes.where(F.length("shingle_set") > 8).select("node", "signature")
    texts = docs.select(row_key(doc_id, text).alias("node"), F.col(text).alias("text"))
    # Two steps unite most of each component; what they leave apart is compared, then all links are followed.
    links = contracted(similar_pairs(candidate_pairs(worded), worded, texts), steps=2)
    lowest = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    divided = worded.join(lowest, "node", "left").withColumn("component", F.coalesce("component", "node"))
    groups = components(links.unionByName(remaining_links(divided_members(divided), texts)))

    grouped = classes.select("shingle_set", "head", "node").join(groups, "node", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "node"))
    heads = grouped.groupBy("component").agg(F.min("head").alias("head"))
    named = grouped.select("shingle_set", "component").join(heads, "component").select(
        "shingle_set", F.col("head.doc_id").alias("class_id"), F.col("head.row_key").alias("class_key"))
    return same.select("doc_id", "row_key", "shingle_set").join(named, "shingle_set").drop("shingle_set")


def without_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of every duplicate group, the one with the smallest id."""
    heads = near_duplicates(docs, doc_id, text).select(F.col("class_key").alias("row_key")).distinct()
    return keyed_rows(docs, doc_id, text).join(heads, "row_key", "left_semi").dropDuplicates(["row_key"]).select("row.*")


def near_duplicates_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest id of its group of near duplicates."""
    docs = table(spark, folder, "documents", ["doc_id", "text"])
    return near_duplicates(docs).select("doc_id", "class_id")
