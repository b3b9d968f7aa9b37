"""Mine hard negatives: rows of another label that score nearly as high as an anchor's positives.

The score of a row is its inner product with the anchor, over components scaled and floored to
integers.  An anchor's positives are its best rows of the same label.  For each positive, its hard
negatives are the best rows of other labels whose score lies in a window, given in per cent of the
positive's score.

Rows lie in blocks that keep each dimension as one array.  Every block of anchors meets every block
of rows in a vertical scan: the dimensions are read in the order of the anchor's largest components,
and what the unread ones can still add at least and at most, known from the block's smallest and
largest values, removes rows from the candidates until the scores of those left are exact.  A task
keeps only the best rows that it has seen for each anchor, so its memory does not grow with the table.

Defined results: rows without label or vector, or with a null, NaN or infinite component, take no part;
of rows that repeat an id the one with the smallest (label, vector) counts; shorter vectors count as
padded with zeros; equal scores go by the smaller id; an anchor without positives gives no rows; so does
an empty table.  Scores are exact below 2**53.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.tables import stored

BLOCK_ROWS = 8192
ANCHOR_BLOCK_ROWS = 1024
DIMENSIONS_AT_ONCE = 16

# A block is named by its first id.
BLOCK = "first_id long, ids binary, labels binary, matrix binary, type string, dimensions int"
POSITIVES = "block long, anchor_id long, other_id long, score long"
NEGATIVES = "anchor_id long, positive_id long, positive_score long, other_id long, score long"


@dataclass
class Block:
    """Rows as columns: ``matrix`` has one array for each dimension."""
    ids: np.ndarray
    labels: np.ndarray
    matrix: np.ndarray
    lowest: np.ndarray = field(init=False)
    highest: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.lowest, self.highest = self.matrix.min(axis=1), self.matrix.max(axis=1)

    @classmethod
    def read(cls, row: dict, prefix: str = "", dimensions: int = 0) -> Block:
        ids, labels = (np.frombuffer(row[prefix + name], np.int64) for name in ("ids", "labels"))
        matrix = np.frombuffer(row[prefix + "matrix"], row[prefix + "type"]).reshape(-1, len(ids)).astype(float)
        missing = max(0, dimensions - len(matrix))
        return cls(ids, labels, np.pad(matrix, ((0, missing), (0, 0))) if missing else matrix)


def _packer(scale: float, block_rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), block_rows):
                part = batch.slice(at, block_rows)
                ids, labels = (part[name].to_numpy(zero_copy_only=False).astype(np.int64) for name in ("id", "label"))
                vectors = part["vector"]
                sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
                values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
                # At least one dimension, so that a block of empty vectors has scores too.
                rows = np.zeros((len(part), max(1, sizes.max())))
                rows[np.arange(rows.shape[1]) < sizes[:, None]] = values
                usable = np.isfinite(rows).all(axis=1)
                if not usable.any():
                    continue
                matrix = np.floor(scale * rows[usable]).T
                kind = "<i2" if np.abs(matrix).max() < 1 << 15 else "<f8"
                yield pa.RecordBatch.from_pydict({
                    "first_id": [ids[usable][0]], "ids": [ids[usable].tobytes()], "labels": [labels[usable].tobytes()],
                    "matrix": [np.ascontiguousarray(matrix.astype(kind)).tobytes()], "type": [kind],
                    "dimensions": pa.array([len(matrix)], pa.int32())})
    return pack


def in_blocks(rows: DataFrame, scale: float, block_rows: int) -> DataFrame:
    """``rows`` (``id``, ``label``, ``vector``) packed into blocks."""
    return stored(rows.mapInArrow(_packer(scale, block_rows), BLOCK), "vector-blocks")


def scan(anchor: np.ndarray, block: Block, candidates: np.ndarray,
         keep: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The candidates (places in ``block``) left at the end, and their exact scores.  ``keep`` says
    which to keep, given the least and the greatest score that each can still reach."""
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.sort([anchor * block.lowest, anchor * block.highest], axis=0)[:, order]
    unread = np.pad(np.cumsum(ends[:, ::-1], axis=1)[:, ::-1], ((0, 0), (0, 1)))
    scores = np.zeros(len(candidates))
    for at in range(0, len(order), DIMENSIONS_AT_ONCE):
        if not len(candidates):
            break
        read = order[at:at + DIMENSIONS_AT_ONCE]
        scores = scores + anchor[read] @ block.matrix[np.ix_(read, candidates)]
        least, most = unread[:, min(at + DIMENSIONS_AT_ONCE, len(order))]
        kept = keep(scores + least, scores + most)
        candidates, scores = candidates[kept], scores[kept]
    return candidates, scores


def _at_rank(values: np.ndarray, count: int) -> float:
    """The ``count``-th largest value; minus infinity if there are fewer."""
    return np.partition(values, -count)[-count] if len(values) >= count else -np.inf


class Best:
    """The rows with the highest scores so far, ties by the smaller id."""

    def __init__(self, count: int):
        self.count = count
        self.scores, self.ids = np.empty(0), np.empty(0, np.int64)

    @property
    def floor(self) -> float:
        return self.scores[-1] if len(self.scores) == self.count else -np.inf

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
        first = np.lexsort((ids, -scores))[:self.count]
        self.scores, self.ids = scores[first], ids[first]


def _results(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names = [part.split()[0] for part in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=names)


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Block, Block]]:
    for batch in batches:
        for row in batch.to_pylist():
            size = max(row["dimensions"], row["a_dimensions"])
            yield row, Block.read(row, "a_", size), Block.read(row, "", size)


def _positive_search(count: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[tuple[int, int], Best] = {}
        for row, anchors, block in _pairs(batches):
            for i, anchor in enumerate(anchors.ids):
                top = best.setdefault((row["a_first_id"], int(anchor)), Best(count))
                others = np.flatnonzero((block.labels == anchors.labels[i]) & (block.ids != anchor))
                places, scores = scan(anchors.matrix[:, i], block, others,
                                      lambda least, most: most >= max(top.floor, _at_rank(least, count)))
                top.add(scores, block.ids[places])
        if rows := [(*names, int(i), int(s)) for names, top in best.items() for s, i in zip(top.scores, top.ids)]:
            yield _results(rows, POSITIVES)
    return search


class Range:
    """The best rows so far whose score lies in the window of one positive."""

    def __init__(self, positive: dict, count: int, window: tuple[int, int]):
        score = positive["positive_score"]
        self.id, self.score, self.best = positive["positive_id"], score, Best(count)
        self.low, self.high = -(-window[0] * score // 100), window[1] * score // 100

    def keep(self, least: np.ndarray, most: np.ndarray) -> np.ndarray:
        certain = least[(least >= self.low) & (most <= self.high)]
        return (most >= max(self.low, self.best.floor, _at_rank(certain, self.best.count))) & (least <= self.high)


def _negative_search(count: int, window: tuple[int, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges: dict[int, list[Range]] = {}
        for row, anchors, block in _pairs(batches):
            for positive in row["positives"] if int(anchors.ids[0]) not in ranges else ():
                ranges.setdefault(positive["anchor_id"], []).append(Range(positive, count, window))
            for i, anchor in enumerate(anchors.ids):
                own = [r for r in ranges.setdefault(int(anchor), []) if r.low <= r.high]
                if not own:
                    continue
                places, scores = scan(anchors.matrix[:, i], block, np.flatnonzero(block.labels != anchors.labels[i]),
                                      lambda least, most: np.any([r.keep(least, most) for r in own], axis=0))
                for r in own:
                    inside = (scores >= r.low) & (scores <= r.high)
                    r.best.add(scores[inside], block.ids[places[inside]])
        if rows := [(anchor, r.id, r.score, int(i), int(s)) for anchor, own in ranges.items() for r in own
                    for s, i in zip(r.best.scores, r.best.ids)]:
            yield _results(rows, NEGATIVES)
    return search


def _first(found: DataFrame, count: int, *keys: str) -> DataFrame:
    """The first ``count`` rows of each key by score, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine(rows: DataFrame, is_anchor: Column, key: str = "vec_id", label: str = "label", vector: str = "embedding",
         scale: float = 256, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90),
         block_rows: int = BLOCK_ROWS, anchor_block_rows: int = ANCHOR_BLOCK_ROWS) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score`` of the
    first ``negatives`` rows for each of the first ``positives`` rows of every anchor."""
    usable = rows.where(F.col(label).isNotNull() & F.col(vector).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")).where("id IS NOT NULL")
    parts = max(1, -(-usable.count() // block_rows))
    single = stored(usable.repartition(parts, "id").groupBy("id").agg(
        F.min(F.struct("label", "vector", "is_anchor")).alias("row")).select("id", "row.*"), "vectors")
    blocks = in_blocks(single.drop("is_anchor"), scale, block_rows)
    anchors = in_blocks(single.where("is_anchor").drop("is_anchor"), scale, anchor_block_rows)
    anchors = anchors.select([F.col(c).alias(f"a_{c}") for c in anchors.columns])

    # All blocks of anchors against all blocks of rows: what is paired are blocks, not rows.
    same = stored(_first(blocks.crossJoin(anchors).mapInArrow(_positive_search(positives), POSITIVES), positives, "anchor_id"),
                  "positives")
    wanted = same.groupBy(F.col("block").alias("a_first_id")).agg(F.collect_list(F.struct(
        "anchor_id", F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score"))).alias("positives"))
    found = blocks.crossJoin(anchors.join(wanted, "a_first_id")).mapInArrow(_negative_search(negatives, window), NEGATIVES)
    return _first(found, negatives, "anchor_id", "positive_id").select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
