"""Benchmark contamination: which training documents contain passages of test items.

A positional inverted index of the corpus answers phrase queries:

1. The corpus frequency of every benchmark term is counted.
2. Each 13-word window of an item is represented by its two rarest terms, and an
   item by its four rarest at least, as proximity needs as many. Only
   these terms' postings (document, position) are stored, with one end marker
   per document that records its length.
3. Postings minus the term's offset in the item give the place where the item
   would start. Places where two rare terms agree are candidates; the texts of
   these documents alone are then compared word by word.
4. Proximity matches need no order: several rare terms of an item within a few
   dozen words of each other.

Words are runs of digits, letters (A-Z lower-cased) and non-ASCII characters.
An item shorter than a window is one window; an item or document without words
(null, empty) matches nothing.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.llm.keys import row_key, stored, table
from logweave.operators.relational import BROADCAST_ROW_LIMIT, bounded_broadcast

WINDOW = 13
HIT_ONE_IN = 20  # a document is contaminated when one in so many words lies in a benchmark window
NEAR_WORDS, NEAR_TERMS = 40, 4  # proximity: so many rare terms within so many words
END = ""  # the term of end markers

_GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _GAPS), "")


def _exact_words(text: Column) -> Column:
    return _words(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def _benchmark_windows(items: DataFrame) -> DataFrame:
    """One row per window and word in it: item, start, place, term."""
    length = F.least(F.lit(WINDOW), F.size("words"))
    starts = items.where(F.size("words") > 0).select(
        "item", "words", length.alias("length"),
        F.explode(F.sequence(F.lit(0), F.size("words") - length)).alias("start"))
    return starts.select("item", "start", F.posexplode(F.slice("words", F.col("start") + 1, F.col("length")))
                         ).select("item", "start", (F.col("start") + F.col("pos")).alias("place"),
                                  F.lower("col").alias("term"))


def _occurrences(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Every place in ``docs`` (columns doc, text) where one of the distinct ``terms`` stands."""
    spots = docs.select("doc", F.posexplode(F.concat(_words(F.col("text")), F.array(F.lit(END)))).alias("pos", "word"))
    return spots.select("doc", "pos", F.lower("word").alias("term")).join(bounded_broadcast(terms), "term")


def rare_terms(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The two rarest places of every window and those of each item's rarest terms, as distinct (item, place, term)."""
    spots = stored(_benchmark_windows(items), "benchmark_windows")
    frequency = _occurrences(docs, spots.select("term").distinct()).groupBy("term").agg(F.count("*").alias("n"))
    rarest = Window.partitionBy("item", "start").orderBy(F.coalesce("n", F.lit(0)), "term", "place")
    in_item = Window.partitionBy("item").orderBy(F.coalesce("n", F.lit(0)), "term")
    return (spots.join(frequency, "term", "left").withColumn("rank", F.row_number().over(rarest))
            .withColumn("item_rank", F.dense_rank().over(in_item))
            .where((F.col("rank") <= 2) | (F.col("item_rank") <= NEAR_TERMS)).select("item", "place", "term").distinct())


def _covered(spans: Column) -> Column:
    """The number of places inside any of the sorted (start, end) spans."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).alias("upto"))
    return F.aggregate(
        spans, start,
        lambda done, s: F.struct(
            (done["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], done["upto"]))).alias("n"),
            F.greatest(done["upto"], s["end"]).alias("upto")),
        lambda done: done["n"])


def phrase_matches(docs: DataFrame, candidates: DataFrame, items: DataFrame) -> DataFrame:
    """Per document its exact window matches: ``spans`` (item_id, start, end) from candidate places.

    ``candidates`` has doc, item and ``origin``, the place where the item's first word would stand. It is read twice.
    """
    offers = (candidates.join(items, "item")
              .groupBy("doc").agg(F.collect_list(F.struct("item_id", "words", "origin")).alias("offers")))
    # Most texts have no candidate and need no shuffle. Every task gets the hash buckets of those that have one, which
    # never are more than BROADCAST_ROW_LIMIT numbers; a few other texts share a bucket with them and leave at the join.
    bucket = F.pmod(F.xxhash64("doc"), F.lit(BROADCAST_ROW_LIMIT)).alias("bucket")
    taken = F.broadcast(candidates.select(bucket).distinct())
    texts = (docs.select("*", bucket).join(taken, "bucket", "left_semi").join(offers.hint("merge"), "doc")
             .select("doc", "offers", _exact_words(F.col("text")).alias("own")))

    def matches(offer: Column) -> Column:
        length = F.least(F.lit(WINDOW), F.size(offer["words"]))
        first = F.greatest(F.lit(0), -offer["origin"])
        last = F.least(F.size(offer["words"]), F.size("own") - offer["origin"]) - length
        starts = F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))
        same = F.filter(starts, lambda i: F.slice("own", offer["origin"] + i + 1, length)
                        == F.slice(offer["words"], i + 1, length))
        return F.transform(same, lambda i: F.struct((offer["origin"] + i).alias("start"),
                                                    (offer["origin"] + i + length).alias("end"),
                                                    offer["item_id"].alias("item_id")))

    found = texts.select("doc", F.flatten(F.transform("offers", matches)).alias("spans"))
    return found.groupBy("doc").agg(F.first("spans").alias("spans")).where(F.size("spans") > 0)


def contamination(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id") -> DataFrame:
    """One row per row of ``docs``: id, ``row_key``, ``n_words``, ``spans`` and ``near_items``.

    ``spans`` lists exact window matches by position, ``near_items`` the items with a proximity match.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    keyed = docs.select(F.struct("doc_id", row_key("doc_id", "text").alias("key")).alias("doc"), "text")
    items = benchmark.select(row_key(item_id, text).alias("item"), F.col(item_id).cast("string").alias("item_id"),
                             _exact_words(F.col(text)).alias("words")).dropDuplicates(["item"])
    rare = stored(rare_terms(keyed, items), "rare_terms")

    ends = docs.sparkSession.range(1).select(F.lit(END).alias("term"))
    postings = stored(_occurrences(keyed, rare.select("term").distinct().unionByName(ends)), "postings")
    met = postings.join(rare, "term")

    needed = rare.groupBy("item").agg(F.least(F.lit(2), F.count("*")).alias("needed"),
                                      F.least(F.lit(NEAR_TERMS), F.count_distinct("term")).alias("near_needed"))
    candidates = stored(met.groupBy("doc", "item", (F.col("pos") - F.col("place")).alias("origin"))
                        .agg(F.count("*").alias("terms")).join(needed, "item")
                        .where("terms >= needed").select("doc", "item", "origin"), "candidates")
    phrases = phrase_matches(keyed, candidates, items)

    # Blocks of twice the distance, laid twice, so that every stretch of NEAR_WORDS lies inside one.
    blocks = F.array(F.floor(F.col("pos") / (2 * NEAR_WORDS)) * 2,
                     F.floor((F.col("pos") + NEAR_WORDS) / (2 * NEAR_WORDS)) * 2 + 1)
    near = (met.select("doc", "item", "term", F.explode(blocks).alias("block")).distinct()
            .groupBy("doc", "item", "block").count().join(needed, "item").where("count >= near_needed")
            .join(items, "item").groupBy("doc").agg(F.sort_array(F.collect_set("item_id")).alias("near_items")))

    sized = postings.where(F.col("term") == END).select("doc", F.col("pos").cast("long").alias("n_words"))
    return (sized.join(phrases, "doc", "left").join(near, "doc", "left")
            .select("doc.doc_id", F.col("doc.key").alias("row_key"), "n_words", "spans", "near_items"))


def verdicts(matches: DataFrame) -> DataFrame:
    """``matches`` of ``contamination`` with ``n_hit`` words, the ``items`` met and ``contaminated``."""
    spans = F.coalesce("spans", F.array().cast("array<struct<start:int,end:int,item_id:string>>"))
    counted = matches.withColumn("n_hit", _covered(F.array_sort(spans))).withColumn(
        "items", F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["item_id"]))))
    enough = (F.col("n_hit") > 0) & (HIT_ONE_IN * F.col("n_hit") >= F.col("n_words"))
    return counted.withColumn("contaminated", enough)


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document consists of benchmark passages, and of which items."""
    docs = table(spark, folder, "documents", ["doc_id", "text"])
    benchmark = table(spark, folder, "benchmark", ["item_id", "text"])
    return verdicts(contamination(docs, benchmark)).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
        F.coalesce(F.size("near_items"), F.lit(0)).cast("long").alias("n_near_items"))
