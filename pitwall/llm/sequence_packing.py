"""Pack documents into few sequences of a fixed number of tokens, by length patterns.

A pattern is a set of two or three lengths that fill a sequence exactly.  How often to repeat
each pattern is a non-negative least-squares fit to the histogram of lengths, rounded down.
What the patterns leave is packed longest first, each gap closed with the longest length that
fits.  All of this works on the histogram, which has at most as many entries as a sequence has
tokens, whatever the number of documents.

The plan says which ranks of each length go to which sequences.  Documents are then ranked
within their length and look their place up in the plan.

Defined results: a null text is a document with the end id only; documents longer than a
sequence are cut into full pieces and a rest; repeated rows are packed each; an empty table
gives an empty result.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.tables import stored
from pitwall.llm.tokens import encoder

SEQUENCE_TOKENS = 4096
FIT_ROUNDS = 150
RANK_SALTS = 64


def token_pieces(docs: DataFrame, definition: str, end_id: int, capacity: int = SEQUENCE_TOKENS,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` of each document's pieces."""
    end = np.array([end_id], "<u4").tobytes()
    step = 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition).encode
        for batch in batches:
            rows = []
            for i, value in enumerate(batch.column(1).to_pylist()):
                ids = encode(value) + end
                rows += [(i, n, at // 4, min(step, len(ids) - at) // 4, zlib.crc32(ids[at:at + step]))
                         for n, at in enumerate(range(0, len(ids), step))]
            at, piece, start, length, crc = (np.array(c) for c in zip(*rows)) if rows else [np.array([], int)] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.select(key).schema[0].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def full_patterns(lengths: np.ndarray, capacity: int, grid: int = 64) -> np.ndarray:
    """Sets of two or three present lengths that sum to ``capacity``, one per row, 0 for no
    third.  The middle length of a triple is one of ``grid`` spread over those present."""
    present = np.zeros(capacity + 1, bool)
    present[lengths] = True
    middle = lengths[np.unique(np.linspace(0, len(lengths) - 1, grid).astype(int))]
    first, second = (x.ravel() for x in np.meshgrid(lengths, np.append(middle, 0)))
    rest = capacity - first - second
    fits = (rest > 0) & present[np.maximum(rest, 0)]
    return np.unique(np.sort(np.stack([first, second, rest], 1)[fits], axis=1), axis=0)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, rounds: int = FIT_ROUNDS) -> np.ndarray:
    """Non-negative repeats whose lengths come closest to ``counts`` in least squares, by
    multiplicative updates."""
    counts = counts.astype(float)
    counts[0] = 0.0  # length 0 marks an absent third document
    wanted = counts[patterns].sum(1)
    repeats = np.full(len(patterns), counts.sum() / max(1, 3 * len(patterns)))
    for _ in range(rounds):
        made = np.bincount(patterns.ravel(), np.repeat(repeats, patterns.shape[1]), len(counts))
        made[0] = 0.0
        repeats *= wanted / np.maximum(made[patterns].sum(1), 1e-12)
    return repeats


def plan_sequences(histogram: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, list[int]]]:
    """``(repeats, lengths)`` of each kind of sequence; together they use up the histogram."""
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in histogram.items():
        counts[length] = count
    plan = []
    if counts.sum():
        patterns = full_patterns(np.flatnonzero(counts), capacity)
        repeats = fit_repeats(patterns, counts)
        for i in np.argsort(-repeats, kind="stable"):
            if repeats[i] < 1:
                break
            used, times = np.unique(patterns[i][patterns[i] > 0], return_counts=True)
            n = int(min(repeats[i], (counts[used] // times).min()))
            if n:
                counts[used] -= n * times
                plan.append((n, np.repeat(used, times).tolist()))
    left = np.flatnonzero(counts).tolist()
    while left:
        gap, lengths, at = capacity, [], len(left)
        while at := bisect_right(left, gap, 0, at):
            length = left[at - 1]
            times = min(gap // length, int(counts[length]))
            lengths += [length] * times
            gap -= times * length
            at -= 1
        used, times = np.unique(lengths, return_counts=True)
        n = int((counts[used] // times).min())
        counts[used] -= n * times
        plan.append((n, lengths))
        left = [x for x in left if counts[x]]
    return plan


def place_table(plan: list[tuple[int, list[int]]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For runs of ranks within a length, in order of (length, first rank): the keys that code
    both, the first sequence, and the offset in it."""
    rows, used, sequence = [], {}, 0
    for repeats, lengths in plan:
        offset = 0
        for length in lengths:
            rank = used.get(length, 0)
            rows.append(((length << 44) + rank, sequence, offset))
            used[length] = rank + repeats
            offset += length
        sequence += repeats
    table = np.array(sorted(rows), np.int64).reshape(-1, 3)
    return table[:, 0], table[:, 1], table[:, 2]


def rank_within_length(pieces: DataFrame, salts: int = RANK_SALTS) -> DataFrame:
    """``rank`` of each piece among those of its length, from 0.  A length that many documents
    share is ranked in ``salts`` parts, each starting where the part before it ends."""
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts)))
    before = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    firsts = salted.groupBy("length", "_salt").count().select(
        "length", "_salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    part = Window.partitionBy("length", "_salt").orderBy("doc_id", "piece")
    return salted.withColumn("_row", F.row_number().over(part)).join(firsts, ["length", "_salt"]) \
        .withColumn("rank", F.col("_first") + F.col("_row") - 1).drop("_salt", "_first", "_row")


def pack(docs: DataFrame, definition: str, end_id: int = 1, capacity: int = SEQUENCE_TOKENS,
         key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of ``docs`` with ``sequence_id`` and ``offset``."""
    pieces = stored(token_pieces(docs, definition, end_id, capacity, key, text), "pieces")
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    keys, sequences, offsets = place_table(plan_sequences(histogram, capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def look_up(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        wanted = (length.to_numpy() << 44) + rank.to_numpy()
        run = np.searchsorted(keys, wanted, "right") - 1
        return pd.DataFrame({"sequence_id": sequences[run] + wanted - keys[run], "offset": offsets[run]})

    placed = rank_within_length(pieces).withColumn("_place", look_up("length", "rank"))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32",
                         "_place.sequence_id", "_place.offset")
