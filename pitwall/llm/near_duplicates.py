"""Near-duplicate documents by consistent weighted sampling.

A document is the set of its runs of five words (case and white space aside), weighted by
logarithmic term frequency times the mean inverse document frequency of the five words.  Two documents
are near duplicates when the weighted Jaccard similarity of their shingles is 0.8 or more.

1. Documents with the same words fold into one representative.
2. Improved consistent weighted sampling draws 56 samples per representative.  Two documents
   draw the same sample with a probability equal to their similarity.
3. Samples are banded by fours.  Small buckets compare all members.  Members of a large bucket
   compare with one leader, so a large group of near copies costs one comparison each.
4. Each candidate pair is verified on the texts, and links become classes.
5. Members of a large bucket outside its largest class compare with the whole bucket, text by text.
   So any two near duplicates that share a bucket end in one class.

No step gathers a group in one task.  The work is in proportion to the rows, but for step 5: a
bucket costs its size times the number of its members outside the largest class.

Document frequencies are counted over the whole corpus in a table of fixed size, by hash of
the word; a collision changes a weight slightly and both sides of a comparison alike.

Defined results: fewer than five words make one shingle of all words; documents without a
word (null, empty) are alone in their class; repeated rows share a class; an empty table
gives an empty result.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from pitwall.llm.components import connect
from pitwall.llm.tables import stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SAMPLES, BAND = 56, 4
SMALL_BUCKET = 16
WORD_BUCKETS = 1 << 18
# Size of the table that keeps texts out of joins they have no part in: 4 MB of bits.
ID_BITS = 1 << 25
# Characters of text on either side of one comparison of blocks.
BLOCK_CHARS = 1 << 20
# A pair of similarity 0.8 agrees on fewer samples than this about once in 20,000.
LEAST_AGREEING = 33
SEED = 20_240_501
# Odd factors that tell the places of words in a shingle apart.
PLACES = np.array([1, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], np.uint64)


@functools.lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2^64."""
    base = 0x9E3779B97F4A7C15
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(n, x, np.uint64)), dtype=np.uint64)
                 for x in (base, pow(base, -1, 1 << 64)))


def word_codes(text: str | None) -> np.ndarray:
    """64-bit codes of the words of ``text`` in order, equal on every worker.  A word's code is a
    polynomial over its UTF-8 bytes, read from running sums over the whole text."""
    data = np.frombuffer((text or "").lower().encode("utf-8", "replace"), np.uint8)
    inside = np.concatenate(([False], data > 32, [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    power, inverse = _powers(1 << max(16, len(data).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit codes."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def weighted_shingles(codes: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of a text's word codes, in ascending order, and their weights."""
    if not len(codes):
        return codes, np.array([], np.float32)
    size = min(SHINGLE_WORDS, len(codes))
    idf = rarity[(codes % np.uint64(len(rarity))).view(np.int64)]
    n = len(codes) - size + 1
    shingles, weights = codes[:n].copy(), idf[:n].copy()
    for i in range(1, size):
        shingles += codes[i:i + n] * PLACES[i]
        weights += idf[i:i + n]
    shingles = mix(shingles)
    order = np.argsort(shingles)
    shingles = shingles[order]
    first = np.flatnonzero(np.append(True, shingles[1:] != shingles[:-1]))
    times = np.diff(first, append=n).astype(np.float32)
    return shingles[first], weights[order[first]] * (1 + np.log(times)) / size


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    both = float(np.minimum(a[1][i], b[1][j]).sum(dtype=np.float64))
    return both / max(float(a[1].sum(dtype=np.float64)) + float(b[1].sum(dtype=np.float64)) - both, 1e-9)


@functools.lru_cache(maxsize=1)
def _draws() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tables of the random variables of the sampling scheme (r, ln c, beta), drawn once from a
    fixed seed and looked up by bits of the shingle's code, and a multiplier per sample."""
    rng = np.random.default_rng(SEED)
    n = 1 << 14
    return (rng.gamma(2, 1, n).astype(np.float32), np.log(rng.gamma(2, 1, n)).astype(np.float32),
            rng.uniform(0, 1, n).astype(np.float32),
            rng.integers(0, 1 << 63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1))


def signature(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each sample, 32 bits of the shingle drawn and of its quantised weight."""
    gamma, log_c, beta, factors = _draws()
    log_w = np.log(weights)
    drawn = np.empty(SAMPLES, np.uint64)
    best = np.full(SAMPLES, np.inf, np.float32)
    rows = np.arange(SAMPLES)

    def look_up(table: np.ndarray, bit: int) -> np.ndarray:
        np.right_shift(code, np.uint64(bit), out=index)
        np.bitwise_and(index, np.uint64(len(table) - 1), out=index)
        return np.take(table, index.view(np.int64), mode="clip")

    for at in range(0, len(shingles), 256):  # blocks stay in the processor's cache
        block = shingles[at:at + 256]
        code = factors[:, None] * block
        index = np.empty_like(code)
        r, shift, order = look_up(gamma, 50), look_up(beta, 36), look_up(log_c, 22)
        level = log_w[at:at + 256] / r
        level += shift
        np.floor(level, out=level)
        np.subtract(shift, level, out=shift)
        shift -= 1
        shift *= r
        order += shift  # ln c - r (level - beta + 1)
        i = order.argmin(1)
        least = order[rows, i]
        better = least < best
        best[better] = least[better]
        drawn[better] = (block[i] + level[rows, i].astype(np.int64).view(np.uint64))[better]
    return (mix(drawn) >> np.uint64(32)).astype(np.uint32)


def word_rarity(texts: DataFrame) -> np.ndarray:
    """Smoothed inverse document frequency per word bucket, over every text in ``texts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(WORD_BUCKETS, np.int64)
        docs = 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                docs += 1
                seen[np.unique(word_codes(text) % np.uint64(WORD_BUCKETS)).astype(np.int64)] += 1
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(seen[used], docs))],
                                         ["bucket", "docs"])

    counts = texts.select("text").mapInArrow(count, "bucket long, docs long") \
        .groupBy("bucket").agg(F.sum("docs").alias("docs")).toArrow().to_pydict()
    frequency = np.zeros(WORD_BUCKETS + 1)
    frequency[counts["bucket"]] = counts["docs"]  # bucket -1, the last, holds the number of texts
    return (1 + np.log((frequency[-1] + 1) / (frequency[:-1] + 1))).astype(np.float32)


def signatures(texts: DataFrame, rarity: np.ndarray) -> DataFrame:
    """``id``, ``words`` (a hash of the word sequence) and ``samples`` of texts with a word."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, words, samples = [], [], []
            for i, text in enumerate(batch.column(1).to_pylist()):
                codes = word_codes(text)
                if len(codes):
                    rows.append(i)
                    words.append(xxh3_128_digest(codes.tobytes()))
                    samples.append(signature(*weighted_shingles(codes, rarity)).view(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(words, pa.binary()),
                 pa.array(samples, pa.list_(pa.int32()))], ["id", "words", "samples"])

    return texts.select("id", "text").mapInArrow(sample, "id long, words binary, samples array<int>")


def band_keys(samples: Column) -> Column:
    return F.array(*[F.xxhash64(F.lit(b), F.slice(samples, b * BAND + 1, BAND))
                     for b in range(SAMPLES // BAND)])


def near_links(signed: DataFrame, texts: DataFrame, rarity: np.ndarray, least: float = SIMILARITY) -> DataFrame:
    """Links ``a``, ``b`` between near duplicates that join each class, if not every pair of it."""
    members = signed.select("id", F.explode(band_keys(F.col("samples"))).alias("bucket"))
    # The leader is random by bucket: a member meets another leader in each of its bands.
    sized = stored(members.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"), F.min_by("id", F.xxhash64("bucket", "id")).alias("leader"))
        .where("n > 1"), "buckets")
    in_small = members.join(sized.where(F.col("n") <= SMALL_BUCKET), "bucket") \
        .groupBy("bucket").agg(F.array_sort(F.collect_set("id")).alias("ids"))
    pairs = in_small.select(F.explode(F.flatten(F.transform("ids", lambda a, i: F.transform(
        F.slice("ids", i + 2, SMALL_BUCKET), lambda b: F.struct(a.alias("a"), b.alias("b")))))).alias("p")) \
        .select("p.a", "p.b")
    large = stored(members.join(sized.where(F.col("n") > SMALL_BUCKET), "bucket")
                   .select("id", "bucket", "leader"), "large-buckets")
    led = large.where("id != leader").select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b"))
    candidates = stored(alike(pairs.unionByName(led).distinct(), signed).where("alike").select("a", "b"), "pairs")
    links = stored(verified(candidates, texts, rarity, least).select("a", "b"), "near-links")
    if large.isEmpty():
        return links
    return links.unionByName(left_over_links(large.select("id", "bucket"), links, texts, rarity, least))


def left_over_links(large: DataFrame, links: DataFrame, texts: DataFrame, rarity: np.ndarray, least: float) -> DataFrame:
    """Links that ``links`` lacks between members of a bucket.  Two members of the bucket's largest
    class need none, so each of the others compares with the whole bucket, in blocks of texts."""
    rooted = large.join(connect(links).withColumnRenamed("node", "id"), "id", "left") \
        .select("id", "bucket", F.coalesce("root", "id").alias("root"))
    largest = rooted.groupBy("bucket", "root").agg(F.count(F.lit(1)).alias("n")) \
        .groupBy("bucket").agg(F.max_by("root", F.struct("n", "root")).alias("largest"), F.count(F.lit(1)).alias("classes")) \
        .where("classes > 1")
    open_members = stored(rooted.join(largest, "bucket").select("id", "bucket", "root", (F.col("root") != F.col("largest")).alias("left_over")),
                          "open-buckets")
    held = stored(of_ids(texts, open_members.select("id").distinct())
                  .withColumn("chars", F.length("text").cast("long")), "open-texts")

    def blocks(chars: Column) -> Column:
        return F.ceil(F.sum(chars) / BLOCK_CHARS).cast("int")

    sides = open_members.join(held.select("id", "chars"), "id").groupBy("bucket").agg(
        blocks(F.when(F.col("left_over"), F.col("chars"))).alias("rows"), blocks(F.col("chars")).alias("columns"))
    placed = open_members.join(sides, "bucket")

    def block(count: str) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(count)), F.col(count)).cast("int")

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    left = placed.where("left_over").select("id", "bucket", "root", "left_over", block("rows").alias("row"), every("columns").alias("column"))
    whole = placed.select("id", "bucket", "root", F.lit(False).alias("left_over"), every("rows").alias("row"), block("columns").alias("column"))

    def compare(table: pa.Table) -> pa.Table:
        a, b = link_blocks(*(
            (side["id"].to_numpy(), side["root"].to_numpy(),
             [weighted_shingles(word_codes(t), rarity) for t in side["text"].to_pylist()])
            for side in (table.filter(table["left_over"]), table.filter(pc.invert(table["left_over"])))), least)
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return stored(left.unionByName(whole).join(held.select("id", "text"), "id")
                  .groupBy("bucket", "row", "column").applyInArrow(compare, "a long, b long"), "left-over-links")


def link_blocks(left: tuple, right: tuple, least: float) -> tuple[list[int], list[int]]:
    """Links from ``left`` to ``right`` (ids, roots and weighted shingles) that join different
    classes, one for each two classes that meet."""
    (ids, roots, texts), (other_ids, other_roots, others) = left, right
    if not texts or not others:
        return [], []
    roots, other_roots = roots.copy(), other_roots.copy()
    known, place = np.unique(np.concatenate([codes for codes, _ in texts + others]), return_inverse=True)
    ends = np.cumsum([len(codes) for codes, _ in texts + others])
    own, shared = np.split(place[:ends[len(texts) - 1]], ends[:len(texts) - 1]), place[ends[len(texts) - 1]:]
    weights = np.concatenate([w for _, w in others]).astype(np.float64)
    starts = ends[len(texts) - 1:-1] - ends[len(texts) - 1]
    totals = np.add.reduceat(weights, starts)
    one = np.zeros(len(known))
    a, b = [], []
    for i, (_, w) in enumerate(texts):
        one[own[i]] = w
        both = np.add.reduceat(np.minimum(one[shared], weights), starts)
        one[own[i]] = 0
        near = np.flatnonzero((both >= least * (totals + w.sum(dtype=np.float64) - both)) & (other_roots != roots[i]))
        met, first = np.unique(other_roots[near], return_index=True)
        a += [int(ids[i])] * len(met)
        b += other_ids[near[first]].tolist()
        if len(met):
            other_roots[np.isin(other_roots, met)] = roots[i]
            roots[np.isin(roots, met)] = roots[i]
    return a, b


def of_ids(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``texts`` with one of the ``ids``, each id once.  A table of fixed size, by hash of the id,
    sorts out most other texts before the join shuffles them."""
    place = F.pmod(F.xxhash64("id"), F.lit(ID_BITS)).cast("int")
    byte = F.bit_or(F.call_function("shiftleft", F.lit(1), place % 8))
    marked = ids.groupBy(F.floor(place / 8).cast("int").alias("at")).agg(byte.alias("bits")).toArrow()
    table = np.zeros(ID_BITS // 8, np.uint8)
    table[marked["at"].to_numpy()] = marked["bits"].to_numpy()

    @F.pandas_udf("boolean")
    def may_be_wanted(at: pd.Series) -> pd.Series:
        at = at.to_numpy()
        return pd.Series(table[at >> 3] >> (at & 7) & 1 == 1)

    return texts.where(may_be_wanted(place)).join(ids, "id").dropDuplicates(["id"])


def alike(pairs: DataFrame, signed: DataFrame) -> DataFrame:
    """``pairs`` with ``alike``: whether enough samples agree for a verification to be worth it."""
    first = signed.select(F.col("id").alias("a"), F.col("samples").alias("_a"))
    second = signed.select(F.col("id").alias("b"), F.col("samples").alias("_b"))
    agreeing = F.size(F.filter(F.zip_with("_a", "_b", lambda x, y: x == y), lambda same: same))
    return pairs.join(first, "a").join(second, "b").select("a", "b", (agreeing >= LEAST_AGREEING).alias("alike"))


def verified(pairs: DataFrame, texts: DataFrame, rarity: np.ndarray, least: float = SIMILARITY) -> DataFrame:
    """``pairs`` whose texts have a weighted Jaccard similarity of at least ``least``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similarity = [weighted_jaccard(*(weighted_shingles(word_codes(t), rarity) for t in both))
                          for both in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(similarity, pa.float64())], ["a", "b", "similarity"])

    involved = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    compared = stored(of_ids(texts, involved), "compared-texts")
    first = compared.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    second = compared.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b") \
        .mapInArrow(compare, "a long, b long, similarity double").where(F.col("similarity") >= least)


def near_duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text",
                           least: float = SIMILARITY) -> DataFrame:
    """One row per document: ``key`` and ``class_id``, the smallest id of its class."""
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    rarity = word_rarity(texts)
    every = stored(signatures(texts, rarity), "signatures")
    same_words = stored(every.groupBy("words").agg(F.min("id").alias("first_id")), "same-words")
    signed = stored(every.join(same_words, "words").where("id = first_id")
                    .select("id", "samples").dropDuplicates(["id"]), "representatives")
    roots = connect(near_links(signed, texts, rarity, least))
    classes = every.select("id", "words").join(same_words, "words") \
        .join(roots.withColumnRenamed("node", "first_id"), "first_id", "left") \
        .groupBy("id").agg(F.min(F.coalesce("root", "first_id")).alias("class_id"))
    return texts.select("id").join(classes, "id", "left") \
        .select(F.col("id").alias(key), F.coalesce("class_id", "id").alias("class_id"))


def keep_one_per_class(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each class, the one with the smallest id."""
    others = near_duplicate_classes(docs, key, text).where(F.col("class_id") != F.col(key)) \
        .select(F.col(key).alias("_dropped"))
    return docs.join(others, docs[key] == others["_dropped"], "left_anti")
