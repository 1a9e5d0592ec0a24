"""Scoring texts with a Katz backoff model of word pairs.

The probability of a word follows from the word before it. Pairs that were
counted in the training texts keep their share, lowered by a Good-Turing
discount. What the discounts free is given to the words never seen there, in
proportion to their own probability, by a backoff weight that makes each
context add up to exactly one. Single words are discounted the same way, and
what they free goes to unknown words.

Counts and backoff weights cover all training texts and are never held in one
place. Texts are kept as blocks of word numbers. A block knows its own words,
pairs and contexts by their 64-bit hash; it sends them to tables partitioned by
that hash, where they are added up over all blocks, and gets back the totals of
exactly those that it holds. A word that makes up a third of the corpus is sent
once a block, like any other. Blocks and partitions have a fixed size, so
their number grows with the corpus; a long text is spread over several blocks.

Words are runs of anything but ASCII white space, with A-Z lower-cased; every
text is followed by an end mark that counts as a token. Null texts count as
empty. Repeated rows are scored, and learned from, one by one. Without training
texts every token has probability one.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm import words
from logweave.llm.keys import stored, table

BLOCK_BYTES = 1 << 24  # of text in a block
SLICE_BYTES = 1 << 22  # longer texts are cut, each part starting with the last word of the one before
SHARD_KEYS = 1 << 21   # hashes, repeats in other blocks included, in one partition of a table
RELIABLE = 5  # counts above it only lose half an occurrence

_START, _END = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
_NEXT_WORD = re.compile(rb"[\x20\x09-\x0D]([^\x20\x09-\x0D]+)")
_BLOCK = ("block long, doc array<long>, doc_id array<string>, learn array<boolean>, sizes array<long>, "
          "words binary, numbers binary, n_learned long, n_starts long, n_keys long")
_TOTALS = "shard int, block long, answer binary, first binary"
_SCORED = ("block long, doc array<long>, doc_id array<string>, n_tokens array<long>, n_known array<long>, "
           "base_score array<double>, score array<double>, contexts binary, freed binary, open binary, "
           "open_sizes array<long>")
_DOCUMENT = "doc long, doc_id string, n_tokens long, n_known long, base_score double, score double"


def packed(values: np.ndarray, ascending: bool = False) -> bytes:
    """An array, compressed byte by byte of its numbers; ascending ones as differences."""
    values = np.diff(values, prepend=values.dtype.type(0)) if ascending else values
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.dtype.itemsize).T
    return zlib.compress(planes.tobytes(), 1)


def unpacked(data: bytes, dtype: type, ascending: bool = False) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data), dtype=np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    values = np.ascontiguousarray(planes.T).view(dtype).ravel()
    return np.cumsum(values, dtype=dtype) if ascending else values


def _slices(text: bytes) -> Iterator[tuple[bytes, bool, bool]]:
    """Parts of a text, and whether each is the first and the last."""
    start = 0
    while len(text) - start > SLICE_BYTES and (word := _NEXT_WORD.search(text, start + SLICE_BYTES)):
        yield text[start:word.end(1)], start == 0, False
        start = word.start(1)
    yield text[start:], start == 0, True


def _blocks(docs: DataFrame) -> DataFrame:
    """Texts as blocks of word numbers, from columns ``doc_id`` (text), ``text`` and ``learn``."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place = TaskContext.get().partitionId() << 33
        done = blocks = 0
        for batch in batches:
            parts = [(done + i, doc_id, bool(learn), *part)
                     for i, (doc_id, text, learn) in enumerate(zip(batch["doc_id"], batch["text"], batch["learn"]))
                     for part in _slices(next(iter(words.encoded([text]))).lower())]
            done += len(batch)
            for some in words.groups((len(p[3]) for p in parts), BLOCK_BYTES):
                number, doc_id, learn, texts, is_first, is_last = zip(*parts[some])
                found = words.hash_words(texts)
                is_first, is_last = np.array(is_first), np.array(is_last)
                sizes = np.diff(found.first) + is_first + is_last
                starts = np.cumsum(sizes) - sizes
                tokens = np.empty(sizes.sum(), dtype=np.uint64)
                tokens[starts[is_first]] = _START
                tokens[(starts + sizes - 1)[is_last]] = _END
                shift = starts + is_first - found.first[:-1]
                tokens[np.arange(len(found.hashes)) + np.repeat(shift, np.diff(found.first))] = found.hashes
                own, numbers = np.unique(tokens, return_inverse=True)
                learned = np.array(learn)
                yield pd.DataFrame([{
                    "block": place + blocks, "doc": [place + n for n in number], "doc_id": list(doc_id),
                    "learn": list(learn), "sizes": sizes, "words": packed(own, ascending=True),
                    "numbers": packed(numbers.astype(np.int32)), "n_learned": int((sizes - 1)[learned].sum()),
                    "n_starts": int((learned & is_first).sum()), "n_keys": len(tokens)}])
                blocks += 1

    return docs.mapInPandas(cut, _BLOCK)


class Tokens(NamedTuple):
    """The tokens of a block that are scored, each with the word before it."""
    words: np.ndarray    # hashes in order
    word: np.ndarray     # place in ``words``
    context: np.ndarray  # place in ``words`` of the word before
    learn: np.ndarray    # whether it stands in a training text
    edges: np.ndarray    # where each part of a text starts

    @classmethod
    def of(cls, row: pd.Series) -> Tokens:
        sizes = np.asarray(row["sizes"])
        numbers = unpacked(row["numbers"], np.int32)
        scored = np.ones(len(numbers), dtype=bool)
        scored[np.cumsum(sizes) - sizes] = False
        at = np.flatnonzero(scored)
        return cls(unpacked(row["words"], np.uint64, ascending=True), numbers[at], numbers[at - 1],
                   np.repeat(np.asarray(row["learn"], dtype=bool), sizes - 1), np.cumsum(sizes - 1) - (sizes - 1))

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of the distinct pairs in order, a token that ends each, and the pair of each token."""
        keys = words.mix(self.words[self.context] * np.uint64(0xD6E8FEB86659FD93) + self.words[self.word])
        return np.unique(keys, return_index=True, return_inverse=True)


def _word_counts(row: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    tokens = Tokens.of(row)
    return tokens.words, np.bincount(tokens.word, tokens.learn, minlength=len(tokens.words))[None]


def _pair_counts(row: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    tokens = Tokens.of(row)
    keys, _, pair = tokens.pairs()
    return keys, np.bincount(pair, tokens.learn, minlength=len(keys))[None]


def _context_masses(row: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    keys = unpacked(row["contexts"], np.uint64, ascending=True)
    return keys, unpacked(row["freed"], np.float64).reshape(2, len(keys))


def _totals(blocks: DataFrame, shards: int, ask: Callable[[pd.Series], tuple[np.ndarray, np.ndarray]],
            answer: Callable[[np.ndarray], np.ndarray], name: str) -> DataFrame:
    """For each block, the totals over all blocks of the keys it holds.

    ``ask`` gives a block's keys in order and one or more rows of amounts,
    ``answer`` makes one number a key of their totals. The parts of a block's
    answer follow its keys in the order of ``shard``. ``first`` marks each key in one
    of the blocks that hold it.
    """
    bounds = np.array([-(-(s << 64) // shards) for s in range(1, shards)], dtype=np.uint64)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                keys, amounts = ask(row)
                edges = np.concatenate([[0], np.searchsorted(keys, bounds), [len(keys)]])
                for shard in np.flatnonzero(np.diff(edges)):
                    own = slice(edges[shard], edges[shard + 1])
                    yield pd.DataFrame([{"shard": shard, "block": row["block"],
                                         "keys": packed(keys[own], ascending=True),
                                         "amounts": packed(np.ascontiguousarray(amounts[:, own]).ravel())}])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("block")
        keys = [unpacked(k, np.uint64, ascending=True) for k in rows["keys"]]
        amounts = np.concatenate([unpacked(a, np.float64).reshape(-1, len(k)) for a, k in zip(rows["amounts"], keys)],
                                 axis=1)
        ends = np.cumsum([len(k) for k in keys])[:-1]
        joined = np.concatenate(keys)
        order = np.argsort(joined, kind="stable")
        new = np.ones(len(order), dtype=bool)
        new[1:] = joined[order[1:]] != joined[order[:-1]]
        totals = np.empty(len(order))
        totals[order] = answer(np.add.reduceat(amounts[:, order], np.flatnonzero(new), axis=1))[np.cumsum(new) - 1]
        first = np.zeros(len(order), dtype=bool)
        first[order[new]] = True
        return pd.DataFrame({"shard": rows["shard"], "block": rows["block"],
                             "answer": [packed(t) for t in np.split(totals, ends)],
                             "first": [packed(f) for f in np.split(first, ends)]})

    sent = blocks.mapInPandas(send, "shard int, block long, keys binary, amounts binary")
    return stored(sent.groupBy("shard").applyInPandas(add, _TOTALS), name)


def _whole(rows: pd.DataFrame, column: str, dtype: type) -> np.ndarray:
    return np.concatenate([unpacked(part, dtype) for part in rows.sort_values("shard")[column]])


def discounts(frequencies: dict[int, int]) -> np.ndarray:
    """Share kept by counts of 0 to ``RELIABLE``, from how many keys were counted once, twice and so on.

    Good-Turing estimates, scaled so that all they free is what single
    occurrences suggest. Where few or odd counts give no share between 0 and 1,
    a fixed part of an occurrence is taken from each count instead.
    """
    n = [frequencies.get(r, 0) for r in range(RELIABLE + 2)]
    r = np.arange(1, RELIABLE + 1)
    if all(n[1:]):
        beyond = (RELIABLE + 1) * n[RELIABLE + 1] / n[1]
        kept = ((r + 1) * np.array(n[2:]) / (r * np.array(n[1:-1])) - beyond) / (1 - beyond) if beyond < 1 else r * 0.0
        if ((kept > 0) & (kept < 1)).all():
            return np.concatenate([[0.0], kept])
    part = n[1] / (n[1] + 2 * n[2]) if n[1] and n[2] else 0.5
    return np.concatenate([[0.0], 1 - part / r])


def discounted(counts: np.ndarray, kept: np.ndarray) -> np.ndarray:
    """What is left of each count."""
    low = np.minimum(counts, RELIABLE).astype(np.int64)
    return np.where(counts > RELIABLE, counts - 0.5, counts * kept[low])


def _frequencies(totals: DataFrame) -> dict[int, int]:
    """How many distinct keys have each total, all those above ``RELIABLE`` + 1 together."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for answer, first in zip(batch["answer"], batch["first"]):
                own = unpacked(answer, np.float64)[unpacked(first, bool)]
                found, n = np.unique(np.minimum(own, RELIABLE + 2), return_counts=True)
                yield pd.DataFrame({"total": found.astype(int), "n": n})

    found = totals.select("answer", "first").mapInPandas(count, "total int, n long")
    return {row["total"]: row["n"] for row in found.groupBy("total").agg(F.sum("n").alias("n")).collect()}


class Words(NamedTuple):
    """What is known of single words: training tokens, distinct ones, documents, and discounts."""
    n: int
    distinct: int
    documents: int
    kept: np.ndarray
    unknown: float

    def probability(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, discounted(counts, self.kept) / max(self.n, 1), self.unknown)


def _known_words(totals: DataFrame, n: int, documents: int) -> Words:
    """``unknown`` is what the discounts free: all of it without training texts."""
    frequencies = _frequencies(totals)
    kept = discounts(frequencies)
    low = np.arange(RELIABLE + 1)
    freed = sum(frequencies.get(int(r), 0) * r * (1 - kept[r]) for r in low[1:])
    high = sum(frequencies.get(r, 0) for r in (RELIABLE + 1, RELIABLE + 2))
    distinct = sum(count for total, count in frequencies.items() if total > 0)
    return Words(n, distinct, documents, kept, float((freed + 0.5 * high) / n) if n else 1.0)


def _scored_blocks(blocks: DataFrame, word_totals: DataFrame, pair_totals: DataFrame, known: Words,
                   kept: np.ndarray) -> DataFrame:
    """Sums of each part of a text, but for the backoff weights.

    ``contexts`` and ``freed`` hold what a block knows of its contexts: the counts
    freed there, and the probability of the words seen there, each pair in one
    block only. ``open`` names the contexts whose weight is still missing.
    """
    def score(rows: pd.DataFrame) -> pd.DataFrame:
        row = rows[rows["kind"] == 0].iloc[0]
        tokens = Tokens.of(row)
        count = _whole(rows[rows["kind"] == 1], "answer", np.float64)
        keys, example, pair = tokens.pairs()
        pairs = _whole(rows[rows["kind"] == 2], "answer", np.float64)
        owned = _whole(rows[rows["kind"] == 2], "first", bool) & (pairs > 0)

        alone = known.probability(count)
        followed = np.where(tokens.words == _START, known.documents, count)
        base = np.log10((count + 0.5) / (known.n + 0.5 * (known.distinct + 1)))
        seen, before = pairs[pair] > 0, followed[tokens.context]
        logs = np.log10(np.where(seen, np.where(seen, discounted(pairs, kept)[pair], 1), alone[tokens.word]))
        logs -= np.log10(np.maximum(before, 1))

        at = tokens.context[example[owned]]
        sums = [np.bincount(at, part, minlength=len(count)) for part in (
            pairs[owned] - discounted(pairs[owned], kept), alone[tokens.word[example[owned]]])]
        missing = ~seen & (before > 0)
        asked = np.zeros(len(count), dtype=bool)
        asked[at] = asked[tokens.context[missing]] = True
        place = np.cumsum(asked) - 1

        def summed(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, tokens.edges)

        return pd.DataFrame([{
            "block": row["block"], "doc": row["doc"], "doc_id": row["doc_id"],
            "n_tokens": np.asarray(row["sizes"]) - 1, "n_known": summed((count[tokens.word] > 0).astype(np.int64)),
            "base_score": summed(base[tokens.word]), "score": summed(logs),
            "contexts": packed(tokens.words[asked], ascending=True),
            "freed": packed(np.concatenate([part[asked] for part in sums])),
            "open": packed(place[tokens.context[missing]].astype(np.int32)),
            "open_sizes": summed(missing.astype(np.int64))}])

    parts = (blocks.withColumn("kind", F.lit(0))
             .unionByName(word_totals.withColumn("kind", F.lit(1)), allowMissingColumns=True)
             .unionByName(pair_totals.withColumn("kind", F.lit(2)), allowMissingColumns=True))
    return stored(parts.groupBy("block").applyInPandas(score, _SCORED), "scored_blocks")


def _with_backoff(scored: DataFrame, weights: DataFrame) -> DataFrame:
    """One row per part of a text, with the backoff weights of its contexts added."""
    def finish(rows: pd.DataFrame) -> pd.DataFrame:
        row = rows[rows["doc"].notna()].iloc[0]
        answers = rows[rows["doc"].isna()]
        used = unpacked(row["open"], np.int32)
        logs = np.log10(_whole(answers, "answer", np.float64)[used]) if len(used) else np.zeros(0)
        part = np.repeat(np.arange(len(row["doc"])), row["open_sizes"])
        out = pd.DataFrame({name: row[name] for name in ("doc", "doc_id", "n_tokens", "n_known", "base_score")})
        out["score"] = row["score"] + np.bincount(part, logs, minlength=len(out))
        return out

    parts = scored.drop("contexts", "freed").unionByName(weights.drop("first"), allowMissingColumns=True)
    return parts.groupBy("block").applyInPandas(finish, _DOCUMENT)


def scored(docs: DataFrame, learn: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The log10 probability of every text under a model of the rows where ``learn`` is true.

    One row per row of ``docs``: ``doc_id``, ``n_tokens``, ``n_known`` (tokens
    that occur in the training texts), ``train_tokens``, ``base_score`` (single
    words with half an occurrence added to each) and ``score``.
    """
    id_type = docs.schema[doc_id].dataType
    blocks = stored(_blocks(docs.select(F.col(doc_id).cast("string").alias("doc_id"), F.col(text).alias("text"),
                                        F.coalesce(learn, F.lit(False)).alias("learn"))), "word_blocks")
    learned, documents, keys = blocks.agg(
        *[F.coalesce(F.sum(c), F.lit(0)) for c in ("n_learned", "n_starts", "n_keys")]).first()
    shards = max(1, -(-keys // SHARD_KEYS))
    word_totals = _totals(blocks, shards, _word_counts, lambda t: t[0], "word_totals")
    pair_totals = _totals(blocks, shards, _pair_counts, lambda t: t[0], "pair_totals")
    known = _known_words(word_totals, learned, documents)
    parts = _scored_blocks(blocks, word_totals, pair_totals, known, discounts(_frequencies(pair_totals)))
    weights = _totals(parts, shards, _context_masses,
                      lambda t: t[0] / np.maximum(1 - t[1], known.unknown), "backoff_weights")
    total = [F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")]
    return (_with_backoff(parts, weights).groupBy("doc").agg(F.first("doc_id").cast(id_type).alias("doc_id"), *total)
            .select("doc_id", "n_tokens", "n_known", F.lit(learned).cast("long").alias("train_tokens"),
                    "base_score", "score"))


def language_model_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document scored by a model of four fifths of them; ``held_out`` marks the others."""
    docs = table(spark, folder, "documents", ["doc_id", "text"])
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return scored(docs, ~held_out).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score")
