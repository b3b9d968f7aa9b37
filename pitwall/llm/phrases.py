"""Mine phrases of words that occur together more often than apart, for each language.

Texts are lower-cased (A-Z), cut into pieces at punctuation and line ends, and into words at blanks.
Phrases never cross pieces.  The score of a phrase compares its count with those of its two parts, at
the cut where it is lowest.  A phrase that nearly always occurs inside a longer one is left out.

Each shard of texts becomes an FM-index over its word numbers: the word before every suffix, with the
suffixes in the order of their first four words.  The index alone gives all phrases of up to four words
with their counts: a phrase is an interval of suffixes, intervals are extended by one word for all
phrases at once, and counts are summed across shards.  Longer phrases are only counted where every pair
of neighbouring words in them is frequent in the whole corpus, as no other phrase can be.

Defined results: a null text counts as empty, a null language as ``und``; rows that repeat count each
time; texts without words and empty tables give no phrases.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.tables import stored

DEPTH = 4
LEAST_COUNT = 30
COVERED_PERCENT = 80
SCALE = 2_000_000
SHARD_BYTES = 16 << 20
ROWS_AT_ONCE = 200_000

INDEX = "lang string, shard long, n_words long, vocabulary binary, before binary"
COUNTS = "lang string, shard long, place int, words int, phrase string, count long"

# Bytes: capitals become small, ends of pieces become line ends, tabs become blanks.
FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\x0d\x09", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9 + b" ")


def word_numbers(texts: list[bytes]) -> tuple[bytes, np.ndarray]:
    """The vocabulary, each word followed by a blank, and the texts as numbers of words.  The number
    0 and the first word, a line end, stand between pieces."""
    text = b"\n ".join([b"", *(t.translate(FOLD).replace(b"\n", b" \n ") + b" " for t in texts), b""])
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == ord(" ")) + 1
    words = pa.Array.from_buffers(pa.large_binary(), len(ends), [
        None, pa.py_buffer(np.append(0, ends)), pa.py_buffer(text)]).dictionary_encode()
    numbers = words.indices.to_numpy()
    blank = words.dictionary.index(pa.scalar(b" ", pa.large_binary())).as_py()
    if blank >= 0:
        numbers = numbers[numbers != blank]
    # Several line ends in a row say no more than one.
    kept = np.append(True, (numbers[1:] != 0) | (numbers[:-1] != 0))
    return b"".join(words.dictionary.to_pylist()), numbers[kept].astype(np.int32)


def changes(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it; the first one does."""
    return np.append(True, values[1:] != values[:-1])


def words_before(numbers: np.ndarray) -> np.ndarray:
    """The word before each suffix, with the suffixes sorted by their first four words."""
    rank = numbers
    for step in (1, 2):
        pair = rank * (np.int64(rank.max()) + 1) + np.roll(rank, -step)
        order = np.argsort(pair, kind="stable")
        rank = np.empty(len(pair), np.int32)
        rank[order] = np.cumsum(changes(pair[order]), dtype=np.int32)
    return numbers[order - 1]


class Index:
    """Intervals of suffixes that start with the same words, found from the words before them.

    Places are kept in 32 bits: several indexes are open in one executor, and these arrays are most of it."""

    def __init__(self, before: np.ndarray):
        # Where the suffix that starts one word later is: the n-th suffix that starts with a word
        # follows the n-th place that has this word before it.
        self.later = np.argsort(before, kind="stable").astype(np.int32)
        self.first = before[self.later]
        self.starts = changes(self.first)

    def intervals(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For one word, two words and so on: the interval of each suffix, named by its first place,
        and those first places."""
        starts = self.starts
        for _ in range(DEPTH):
            places = np.flatnonzero(starts).astype(np.int32)
            interval = np.repeat(places, np.diff(places, append=np.int32(len(starts))))
            yield interval, places
            starts = self.starts | changes(interval[self.later])

    def words(self, places: np.ndarray, count: int) -> list[np.ndarray]:
        """The first words of the suffixes at ``places``."""
        found = []
        for _ in range(count):
            found.append(self.first[places])
            places = self.later[places]
        return found


def _vocabulary(words: pa.Buffer) -> pa.Array:
    ends = np.flatnonzero(np.frombuffer(words, np.uint8) == ord(" ")) + 1
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(np.append(0, ends)), pa.py_buffer(words)])


def build_indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """FM-indexes of about ``SHARD_BYTES`` of text, each of one language."""
    waiting, sizes, made = defaultdict(list), defaultdict(int), 0
    name = TaskContext.get().partitionId() << 32

    def index(lang: str) -> pa.RecordBatch:
        vocabulary, numbers = word_numbers(waiting.pop(lang))
        del sizes[lang]
        return pa.RecordBatch.from_pydict({
            "lang": [lang], "shard": [name + made], "n_words": [np.count_nonzero(numbers)],
            "vocabulary": [vocabulary], "before": [words_before(numbers).tobytes()]})

    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
            waiting[lang].append(text)
            sizes[lang] += len(text)
            if sizes[lang] >= SHARD_BYTES or sum(sizes.values()) >= 2 * SHARD_BYTES:
                yield index(max(sizes, key=sizes.get))
                made += 1
    for lang in list(waiting):
        yield index(lang)
        made += 1


def _counted(row: dict, index: Index, interval_starts: np.ndarray, usable: np.ndarray, size: int) -> Iterator[pa.RecordBatch]:
    """The intervals that are ``usable`` and hold no end of a piece, as rows of counts."""
    counts = np.diff(interval_starts, append=np.int32(len(index.first)))[usable]
    places = interval_starts[usable]
    words = index.words(places, size)
    whole = np.logical_and.reduce([w != 0 for w in words])
    places, counts, words = places[whole], counts[whole], [w[whole] for w in words]
    vocabulary, lang, shard = _vocabulary(row["vocabulary"].as_buffer()), row["lang"].as_py(), row["shard"].as_py()
    for at in range(0, len(places), ROWS_AT_ONCE):
        part = slice(at, at + ROWS_AT_ONCE)
        texts = pc.binary_join_element_wise(*[vocabulary.take(pa.array(w[part])) for w in words], pa.scalar(b"", pa.large_binary()))
        rows = len(texts)
        yield pa.RecordBatch.from_pydict({
            "lang": pa.array([lang]).take(pa.array(np.zeros(rows, np.int8))), "shard": np.full(rows, shard),
            "place": places[part], "words": np.full(rows, size, np.int32),
            "phrase": texts.cast(pa.large_string()).cast(pa.string()), "count": counts[part].astype(np.int64)})


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The indexes of ``batches`` one by one, as values that are not copied, because each is large."""
    for batch in batches:
        for at in range(batch.num_rows):
            yield {name: batch[name][at] for name in batch.schema.names}
            pa.default_memory_pool().release_unused()


def count_short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of all words and pairs of words of each index."""
    for row in _rows(batches):
        index = Index(np.frombuffer(row["before"].as_buffer(), np.int32))
        for size, (_, places) in zip((1, 2), index.intervals()):
            yield from _counted(row, index, places, np.ones(len(places), bool), size)


def count_long(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the longer phrases of each index in which all pairs of words are among its ``pairs``."""
    for row in _rows(batches):
        index = Index(np.frombuffer(row["before"].as_buffer(), np.int32))
        frequent = np.zeros(len(index.first), bool)
        frequent[row["pairs"].values.to_numpy()] = True
        for size, (interval, places) in enumerate(index.intervals(), 1):
            if size == 2:
                frequent = usable = frequent[interval]
            elif size > 2:
                usable = frequent & usable[index.later]
                yield from _counted(row, index, places, usable[places], size)


def _part(phrase: str, start: int, end: str) -> F.Column:
    return F.expr(f"array_join(slice(split({phrase}, ' '), {start}, {end}), ' ')")


def frequent_phrases(docs: DataFrame, lang: str, text: str, least_count: int) -> tuple[DataFrame, DataFrame]:
    """Number of words ``n`` of each language, and all frequent phrases: ``lang``, ``phrase``,
    ``words`` and ``count``."""
    texts = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.coalesce(text, F.lit("")).alias("text"))
    indexes = stored(texts.mapInArrow(build_indexes, INDEX), "phrase-indexes")
    # One phrase has a row for each shard at most, so no key can grow large here.
    same = Window.partitionBy("lang", "phrase")
    short = stored(indexes.mapInArrow(count_short, COUNTS).withColumn("total", F.sum("count").over(same))
                   .where(F.col("total") >= least_count), "short-phrases")
    pairs = short.where("words = 2").groupBy("shard").agg(F.collect_list("place").alias("pairs"))
    # Indexes are megabytes each and compress well: as many partitions as indexes keep a task to a few of them,
    # and hashing the pairs instead of sorting both sides keeps them out of memory.
    spread = indexes.repartition(max(1, indexes.count()), "shard")
    longer = spread.join(pairs.hint("shuffle_hash"), "shard").mapInArrow(count_long, COUNTS).groupBy("lang", "phrase", "words") \
        .agg(F.sum("count").alias("count")).where(F.col("count") >= least_count)
    counts = short.groupBy("lang", "phrase", "words").agg(F.first("total").alias("count")).unionByName(longer) \
        .withColumn("phrase", F.rtrim("phrase"))
    return indexes.groupBy("lang").agg(F.sum("n_words").alias("n")), stored(counts, "phrases")


def collocations(docs: DataFrame, lang: str = "lang", text: str = "text", least_count: int = LEAST_COUNT,
                 covered_percent: int = COVERED_PERCENT, first: int = 2000) -> DataFrame:
    """The ``first`` phrases of each language by score: ``lang``, ``rank``, ``phrase``, its count ``a``, the
    counts ``l`` and ``r`` of its parts, the number of words ``n`` and ``score``."""
    sizes, counts = frequent_phrases(docs, lang, text, least_count)
    candidates = counts.where("words > 1").withColumnRenamed("count", "a")

    inside = candidates.where("words > 2").select("lang", "a", F.explode(F.array(
        _part("phrase", 1, "words - 1"), _part("phrase", 2, "words - 1"))).alias("phrase")) \
        .groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    free = candidates.join(inside, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a")))

    cuts = free.select("lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    halves = cuts.withColumns({"left": _part("phrase", 1, "cut"), "right": _part("phrase", "cut + 1", "words - cut")})
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("count").alias("r"))
    score = F.expr(f"(CAST({SCALE} AS DECIMAL(19, 0)) * CAST(a AS DECIMAL(19, 0))) div CAST(l + r AS DECIMAL(20, 0))")
    scored = halves.join(left, ["lang", "left"]).join(right, ["lang", "right"]).withColumn("score", score) \
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("cut"))

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score") \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= first)
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
