"""Secret scan: find credentials in whole texts and tell live ones from copied examples.

Kinds with a known form are matched by regular expressions. Each value's hash
is then counted over the corpus by distinct repositories and owners. A value
that many owners publish is an example from some manual; one that stays with
few owners looks live. Besides assigned values, access keys and long hex
strings, tokens with a published prefix are reported as ``token`` spans.

Everything is a column expression. Positions come from splitting a text at its
matches: the lengths of the gaps and of the matches add up to the offsets, in
code points. Null text counts as empty and has no secrets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.keys import keyed_rows, row_key, stored, table

# Kind, pattern, group that holds the value, fewest characters of the value.
KINDS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
    ("token", r"(?:gh[pousr]_|github_pat_|xox[abprs]-|glpat-|sk_live_|AIza)[A-Za-z0-9_-]{16,}", 0, 20),
]
BASE = ("assign", "access", "hex")
EXAMPLE_OWNERS = 5  # a value published by so many owners is an example
REDACTED = "[secret removed]"

_SPAN = "array<struct<start:int,kind_no:int,kind:string,end:int,value:bigint>>"


def _values(text: Column, kind_no: int) -> Column:
    _, pattern, group, _ = KINDS[kind_no]
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(group))


def _pieces(text: Column, kind_no: int) -> Column:
    """A text cut at its matches: structs of gap, the match after it, and the match's value."""
    pattern = KINDS[kind_no][1]
    return F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                        _values(text, kind_no).alias("value"))


def _spans(text: Column, kind_no: int) -> Column:
    """The spans of one kind whose values are long enough, leftmost first and not overlapping."""
    kind, _, _, least = KINDS[kind_no]
    none = F.array().cast(_SPAN)

    def step(done: Column, piece: Column) -> Column:
        begin = done["at"] + F.length(piece["gap"])
        end = begin + F.coalesce(F.length(piece["match"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(kind_no).alias("kind_no"), F.lit(kind).alias("kind"),
                        end.alias("end"), F.xxhash64(piece["value"]).alias("value"))
        own = F.when(F.length(piece["value"]) >= least, F.array(span).cast(_SPAN)).otherwise(none)
        return F.struct(end.alias("at"), F.concat(done["spans"], own).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    long_enough = F.exists(_values(text, kind_no), lambda value: F.length(value) >= least)
    return F.when(long_enough, F.aggregate(_pieces(text, kind_no), start, step, lambda done: done["spans"])
                  ).otherwise(none)


def secret_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", owner: str = "source",
                 repository: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: doc_id, row_key, owner, repository and its sorted ``spans``."""
    whole = F.coalesce(F.col(text), F.lit(""))
    spans = F.array_sort(F.concat(*[_spans(whole, k) for k in range(len(KINDS))]))
    return docs.select(F.col(doc_id).alias("doc_id"), row_key(doc_id, text).alias("row_key"),
                       F.col(owner).cast("string").alias("owner"),
                       F.col(repository).cast("string").alias("repository"), spans.alias("spans"))


def ownership(found: DataFrame) -> DataFrame:
    """Per value hash the distinct ``owners`` and ``repositories`` it was found at, and whether it is an ``example``.

    Unknown owners count as one owner. Places are made distinct first, so a
    value copied into a third of all documents is counted in many tasks.
    """
    places = found.select(F.explode("spans.value").alias("value"), F.coalesce("owner", F.lit("")).alias("owner"),
                          F.coalesce("repository", F.lit("")).alias("repository")).distinct()
    return (places.groupBy("value", "owner").agg(F.count("*").alias("n"))
            .groupBy("value").agg(F.count("*").alias("owners"), F.sum("n").alias("repositories"))
            .withColumn("example", F.col("owners") >= EXAMPLE_OWNERS))


def classified(found: DataFrame) -> DataFrame:
    """``found`` with ``examples``, the hashes of its values that are widely copied examples."""
    values = found.select("row_key", F.explode("spans.value").alias("value")).distinct()
    examples = (values.join(ownership(found).where("example"), "value")
                .groupBy("row_key").agg(F.collect_set("value").alias("examples")))
    return found.join(examples, "row_key", "left").withColumn(
        "examples", F.coalesce("examples", F.array().cast("array<bigint>")))


def _redacted_kind(text: Column, kind_no: int) -> Column:
    least = KINDS[kind_no][3]

    def kept(piece: Column) -> Column:
        live = (F.length(piece["value"]) >= least) & ~F.array_contains("examples", F.xxhash64(piece["value"]))
        return F.concat(piece["gap"], F.when(live, F.lit(REDACTED)).otherwise(F.coalesce(piece["match"], F.lit(""))))

    return F.array_join(F.transform(_pieces(text, kind_no), kept), "")


def redacted(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", owner: str = "source") -> DataFrame:
    """``docs`` with every live-looking secret replaced in ``text``; examples and all other text stay."""
    found = stored(secret_spans(docs, doc_id, text, owner, doc_id), "secrets")
    hits = classified(found.where(F.size("spans") > 0)).groupBy("row_key").agg(F.first("examples").alias("examples"))
    clean = F.col("row")[text]
    for k in range(len(KINDS)):
        clean = _redacted_kind(clean, k)
    keyed = keyed_rows(docs, doc_id, text).join(hits, "row_key", "left")
    value = F.when(F.col("examples").isNull(), F.col("row")[text]).otherwise(clean)
    return keyed.select(*[value.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns])


def secrets_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of every document's secrets, and how many look live or are copied examples."""
    docs = table(spark, folder, "documents", ["doc_id", "text", "source"])
    found = stored(secret_spans(docs), "secrets")
    hits = classified(found.where(F.size("spans") > 0)).groupBy("row_key").agg(F.first("examples").alias("examples"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["kind"].isin(*BASE))
    copied = F.size(F.filter("spans", lambda s: F.array_contains("examples", s["value"])))
    n_examples = F.coalesce(F.when(F.col("examples").isNotNull(), copied), F.lit(0)).cast("long")
    return found.join(hits, "row_key", "left").select(
        "doc_id", *[count(kind) for kind in BASE], F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"), (F.size("spans") - n_examples).alias("n_live"),
        n_examples.alias("n_examples"))
