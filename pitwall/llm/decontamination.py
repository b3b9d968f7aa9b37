"""Find benchmark items in documents, allowing for a share of edited characters.

An item of n characters may differ from the document in k = ``max_error`` * n edits.  Cut into
k + 1 pieces, at least one piece must then occur unchanged.  One pass over the text finds all
pieces of all items.  Around each hit, the item is rejected if too few of its three-letter runs
occur (each edit removes three at most), and otherwise aligned by Myers' bit-parallel distance.

An item too short for an edit counts only as whole words: "yes" is not found in "eyes".  Of several
matches of an item in a document, the one with the fewest edits is returned, then the first.

Items are handled in blocks of bounded size, each block one pass over the documents.

Texts are compared in lower case with white space made single spaces; positions refer to that
form.  Defined results: null and empty texts have no hits, null and empty items are never
found; repeated rows are each searched; empty tables give an empty result.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_ERROR = 0.09
ITEM_BLOCK = 50_000
BLOCK_CHARS = 50_000_000
# Shorter items, such as "yes", occur in clean documents too and condemn none.
LEAST_CHARS = 20
HITS = "array<struct<item_id:long,distance:int,start:int,end:int>>"


def plain(text: str | None) -> str:
    return " ".join(text.lower().split()) if text else ""


def least_distance(item: str, text: str) -> tuple[int, int]:
    """Fewest edits between ``item`` and any part of ``text``, and where the first such part ends."""
    places: dict[str, int] = defaultdict(int)
    for i, c in enumerate(item):
        places[c] |= 1 << i
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, score = full, 0, len(item)  # vertical differences of +1 and -1
    best = score, 0
    for at, c in enumerate(text, 1):
        equal = places.get(c, 0)
        same = equal | down
        diagonal = (((equal & up) + up) ^ up) | equal
        right, left = down | (full & ~(diagonal | up)), up & diagonal
        score += bool(right & last) - bool(left & last)
        right, left = (right << 1) & full, (left << 1) & full
        up, down = left | (full & ~(same | right)), right & same
        if score < best[0]:
            best = score, at
    return best


def cuts_word(text: str, at: int) -> bool:
    """Whether a word goes on across position ``at``."""
    return 0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum()


class ItemFinder:
    def __init__(self, items: list[tuple[int, str]], max_error: float = MAX_ERROR):
        self.items, pieces = [], defaultdict(list)
        for item_id, text in items:
            text = plain(text)
            if not text:
                continue
            budget = int(len(text) * max_error)
            for i in range(budget + 1):
                begin, end = (len(text) * j // (budget + 1) for j in (i, i + 1))
                pieces[text[begin:end]].append((len(self.items), end))
            self.items.append((item_id, text, budget, {text[i:i + 3] for i in range(len(text) - 2)}))
        self.pieces = ahocorasick.Automaton()
        for piece, uses in pieces.items():
            self.pieces.add_word(piece, uses)
        if pieces:
            self.pieces.make_automaton()

    def find(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """The best match of each item in ``text``: item, edits, start, end."""
        text = plain(text)
        if not text or not self.items:
            return []
        best, tried = {}, {}
        for last, uses in self.pieces.iter(text):
            for n, piece_end in uses:
                begin = last + 1 - piece_end
                item_id, item, budget, runs = self.items[n]
                # Hits that place the item up to ``budget`` later fall in the same widened window.
                if n in tried and tried[n] <= begin <= tried[n] + budget:
                    continue
                tried[n] = begin
                if not budget and (cuts_word(text, begin) or cuts_word(text, begin + len(item))):
                    continue
                low, high = max(0, begin - budget), begin + 3 * budget + len(item)
                window = text[low:high]
                if len(runs.intersection([window[i:i + 3] for i in range(len(window) - 2)])) < len(runs) - 3 * budget:
                    continue
                distance, end = least_distance(item, window)
                if distance <= budget and (n not in best or distance <= best[n][1]):
                    size = least_distance(item[::-1], window[:end][::-1])[1]
                    match = item_id, distance, low + end - size, low + end
                    best[n] = min(match, best.get(n, match))
        return list(best.values())


def item_hits(items: list[tuple[int, str]], text: Column, max_error: float = MAX_ERROR) -> Column:
    """The hits of ``items`` in a text column."""

    @F.pandas_udf(HITS)
    def search(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = ItemFinder(items, max_error)
        for series in texts:
            yield pd.Series([[dict(zip(("item_id", "distance", "start", "end"), hit)) for hit in finder.find(t)]
                             for t in series], dtype=object)

    return search(text)


def item_blocks(benchmark: DataFrame, key: str = "item_id", text: str = "text",
                size: int = ITEM_BLOCK, chars: int = BLOCK_CHARS) -> Iterator[list[tuple[int, str]]]:
    """The items, about ``size`` items or ``chars`` characters at a time."""
    count, length = benchmark.agg(F.count(F.lit(1)), F.sum(F.length(text))).first()
    blocks = max(1, math.ceil(count / size), math.ceil((length or 0) / chars))
    for n in range(blocks):
        yield [tuple(row) for row in benchmark.select(key, text).where(
            F.pmod(F.xxhash64(key), F.lit(blocks)) == n).collect()]


def find_items(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document and item found in it: ``key``, ``item_id``, ``distance``, ``start``, ``end``."""
    found = None
    for items in item_blocks(benchmark):
        hits = docs.select(key, F.explode(item_hits(items, F.col(text))).alias("_hit")).select(key, "_hit.*")
        found = hits if found is None else found.unionByName(hits)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", least: int = LEAST_CHARS) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item of at least ``least`` characters."""
    for items in item_blocks(benchmark.where(F.length(F.trim("text")) >= least)):
        docs = docs.where(F.size(item_hits(items, docs[text])) == 0)
    return docs
