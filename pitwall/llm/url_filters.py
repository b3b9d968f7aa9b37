"""Judge URLs by lists of hosts and path prefixes, held in Bloom filter cascades.

A rule names a host and the start of a path.  It fits URLs on that host and all its subdomains
whose path starts so.  Of several fitting rules the longest wins, then the one with the longer host.

A URL has few keys that a rule could have: one for each pair of host labels and path length that
occurs among the rules.  Whether a key is listed is told by a cascade of Bloom filters.  The first
level encodes the listed keys.  The second encodes the keys of the corpus that pass the first by
mistake, the third the listed keys that pass the second, and so on until no mistake is left.  Since
the levels are built over every key of the corpus, the answer is exact for each of them, and judging
is a plain scan.  A list too large for that (``max_filter_bytes``) is joined instead.

Defined results: a null URL and one without ``://`` have an empty host and path, which no rule fits;
rules without a host are ignored; a rule that is given both as ``allow`` and as ``block`` blocks;
repeated rows are each returned; without rules every URL gets the fallback's verdict.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.tables import stored

ALLOW, BLOCK = "allow", "block"
MAX_FILTER_BYTES = 4 << 20
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Words in host names that mark gambling, pharmacy, adult and loan spam.
SPAM_WORDS = ("casino", "poker", "bets", "jackpot", "pills", "viagra", "pharma", "porn", "xxx", "payday")


@dataclass(frozen=True)
class Level:
    """One Bloom filter: its 64-bit words as text, and how many hashes a key has."""
    words: str
    bits: int
    hashes: int
    seed: int

    def passes(self, key: Column) -> Column:
        words = F.split(F.lit(self.words), ",").cast("array<long>")

        def is_set(i: Column) -> Column:
            at = _position(key, i, self.seed, self.bits)
            return F.getbit(F.get(words, F.shiftright(at, 6).cast("int")), (at % 64).cast("int")) == 1
        return F.forall(_numbers(self.hashes), is_set)


@dataclass(frozen=True)
class Cascade:
    """Exact membership for every key of the corpus that the levels were built over."""
    levels: tuple[Level, ...]

    def holds(self, key: Column) -> Column:
        # Odd levels encode listed keys, even ones the others.  The first level that a key does
        # not pass tells that it belongs to the other side; one that passes all is of the last.
        found = F.lit(len(self.levels) % 2 == 1)
        for number in range(len(self.levels), 0, -1):
            found = F.when(self.levels[number - 1].passes(key), found).otherwise(F.lit(number % 2 == 0))
        return found


def _numbers(count: int) -> Column:
    return F.array(*[F.lit(i) for i in range(count)])


def _position(key: Column, i: Column, seed: int, bits: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), i, key), F.lit(bits).cast("long"))


def _bits(count: int, mistakes: float) -> int:
    """Bits of a filter for ``count`` keys that other keys pass with probability ``mistakes``."""
    return max(64, math.ceil(count * -math.log(mistakes) / math.log(2) ** 2))


def _level(keys: DataFrame, count: int, mistakes: float, seed: int) -> Level:
    bits = _bits(count, mistakes)
    hashes = max(1, round(-math.log2(mistakes)))
    at = keys.select(F.explode(F.transform(_numbers(hashes), lambda i: _position(F.col("key"), i, seed, bits))).alias("at"))
    word = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("at") % 64).cast("int"))
    found = dict(map(tuple, at.groupBy(F.shiftright("at", 6).alias("word")).agg(F.bit_or(word)).collect()))
    return Level(",".join(str(found.get(i, 0)) for i in range(bits // 64 + 1)), bits, hashes, seed)


def build_cascade(listed: DataFrame, corpus: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES) -> Cascade | None:
    """The cascade of the ``listed`` keys over all keys of ``corpus`` (both with a column ``key``), or
    None if the first level would take more than ``max_filter_bytes``.

    The corpus's keys are tested where they lie: only those that pass the first level by mistake
    are shuffled and stored."""
    inside = stored(listed.select("key").where("key IS NOT NULL").distinct(), "listed-keys")
    count = inside.count()
    if not count:
        return Cascade(())
    # About as many mistakes as listed keys: the size at which the whole cascade is smallest.
    mistakes = min(0.5, count / max(1, corpus.agg(F.approx_count_distinct("key")).first()[0]))
    if _bits(count, mistakes) > 8 * max_filter_bytes:
        return None
    levels = [_level(inside, count, mistakes, 1)]
    outside = stored(corpus.select("key").where(levels[0].passes(F.col("key"))).distinct()
                     .join(inside, "key", "left_anti"), "passed-keys")
    while count := outside.count():
        inside, outside = outside, inside
        levels.append(_level(inside, count, 0.5, len(levels) + 1))
        outside = stored(outside.where(levels[-1].passes(F.col("key"))), "passed-keys")
    return Cascade(tuple(levels))


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """After the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _labels(host: Column) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit("."), F.lit(""))) + 1


def _shapes(rules: DataFrame) -> list[tuple[int, int]]:
    """The pairs of host labels and path length among ``rules``: a few dozen in practice, as names
    have at most 127 labels."""
    return [tuple(row) for row in rules.select(_labels(F.col("host")), F.length("path")).distinct().collect()]


def _key(host: Column, path: Column, labels: int, length: int) -> Column:
    """The rule of this shape that would fit, or null where host or path are too short."""
    return F.when((_labels(host) >= labels) & (F.length(path) >= length) & (host != ""),
                  F.concat(F.substring_index(host, ".", -labels), F.substring(path, 1, length)))


def _fitting(host: Column, path: Column, shapes: list[tuple[int, int]]) -> Column:
    """All rules that would fit, the longest first, then those with the longer host."""
    ranked = [F.struct((-F.length(key)).alias("size"), F.lit(length).alias("path"), key.alias("key"))
              for labels, length in shapes for key in [_key(host, path, labels, length)]]
    return F.transform(F.array_sort(F.filter(F.array(*ranked), lambda r: r["key"].isNotNull())), lambda r: r["key"])


def _clean(rules: DataFrame) -> DataFrame:
    """One row per rule, with its ``key`` and whether it blocks."""
    host = F.translate("host", UPPER, LOWER)
    return rules.where(F.coalesce("host", F.lit("")) != "").groupBy(
        host.alias("host"), F.coalesce("path", F.lit("")).alias("path")).agg(
        F.max(F.col("verdict") == BLOCK).alias("blocks")).withColumn("key", F.concat("host", "path"))


def with_rule(urls: DataFrame, rules: DataFrame, rule: str = "rule", verdict: str = "verdict",
              max_filter_bytes: int = MAX_FILTER_BYTES) -> DataFrame:
    """``urls`` (with ``host`` and ``path``) and the rule that decides on each: ``rule`` is its host and
    path, ``verdict`` is ``allow`` or ``block``; both are null where no rule fits."""
    rules = _clean(rules)
    shapes = _shapes(rules)
    if not shapes:
        return urls.withColumns({rule: F.lit(None).cast("string"), verdict: F.lit(None).cast("string")})
    keys = _fitting(F.col("host"), F.col("path"), shapes)
    corpus = urls.select(F.explode(keys).alias("key"))
    listed = build_cascade(rules, corpus, max_filter_bytes)
    blocked = build_cascade(rules.where("blocks"), corpus, max_filter_bytes)
    if listed is None or blocked is None:
        return _with_joined_rule(urls, rules, shapes, rule, verdict)
    found = urls.withColumn(rule, F.get(F.filter(keys, listed.holds), F.lit(0)))
    return found.withColumn(verdict, F.when(F.col(rule).isNotNull(),
                                            F.when(blocked.holds(F.col(rule)), BLOCK).otherwise(ALLOW)))


def _with_joined_rule(urls: DataFrame, rules: DataFrame, shapes: list[tuple[int, int]], rule: str, verdict: str) -> DataFrame:
    """As ``with_rule``, by one join for each shape of rule."""
    out, found = urls, []
    for number, (labels, length) in enumerate(shapes):
        of_shape = rules.where((_labels(F.col("host")) == labels) & (F.length("path") == length)).select(
            F.col("key").alias(f"_key{number}"), F.struct(
                F.length("key").alias("size"), (-F.length("path")).alias("path"), "key", "blocks").alias(f"_rule{number}"))
        out = out.join(of_shape, _key(F.col("host"), F.col("path"), labels, length) == F.col(f"_key{number}"), "left")
        found.append(F.col(f"_rule{number}"))
    best = F.array_max(F.array(*found))
    return out.select(*urls.columns, best["key"].alias(rule),
                      F.when(best["blocks"], BLOCK).when(~best["blocks"], ALLOW).alias(verdict))


def spam_hosts(urls: DataFrame, words: tuple[str, ...] = SPAM_WORDS) -> DataFrame:
    """Rules that block every host of ``urls`` whose name holds one of ``words``."""
    spam = reduce(lambda a, b: a | b, [F.col("host").contains(word) for word in words])
    return urls.where(spam).select("host", F.lit("").alias("path"), F.lit(BLOCK).alias("verdict")).distinct()


def judge(pages: DataFrame, rules: DataFrame, url: str = "url", max_filter_bytes: int = MAX_FILTER_BYTES) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.  Where no rule fits, spam hosts are
    blocked and all others allowed."""
    urls = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    ruled = with_rule(urls, rules, max_filter_bytes=max_filter_bytes)
    fallen = with_rule(ruled, spam_hosts(urls), "_host_rule", "_host_verdict", max_filter_bytes)
    return fallen.withColumn("verdict", F.coalesce("verdict", "_host_verdict", F.lit(ALLOW))) \
        .drop("_host_rule", "_host_verdict")
