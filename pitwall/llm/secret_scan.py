"""Find secrets in every version of every file, scanning each distinct content once.

Each version is addressed by the SHA-256 of its text.  A ledger table holds one row per
content and rule version with the spans found.  A run scans only the contents that the
ledger lacks under the current rules, adds them, and joins findings back to all paths.

Spans are code-point offsets, end exclusive.  They come from the texts before each match
(``split``) and the matches themselves (``regexp_extract_all``), so the scan stays inside SQL.

Defined results: a null text counts as empty; paths with the same content share its findings;
repeated rows are each returned; an empty table gives an empty result and ledger.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """``gate`` is a literal that every match contains, checked before the pattern.  Matches whose
    group ``group`` is shorter than ``least`` characters are dropped."""
    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    gate: str = ""


# The first three rules are the base set, in their order among spans that start together.
BASE = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         group=2, least=12),
    Rule("access", r"AKIA[A-Z0-9]+", least=18, gate="AKIA"),
    Rule("hex", r"[0-9a-f]{16,}", least=16),
)
MORE = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----", gate="PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", gate="eyJ"),
)
RULES = (*BASE, *MORE)
RULE_VERSION = 1

SPAN_TYPE = "array<struct<start:int,rank:int,end:int,kind:string>>"


def rule_spans(text: Column, rule: Rule, rank: int) -> Column:
    """Spans of one rule: leftmost matches that do not overlap, without those too short."""
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    tested = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    gaps = F.split(text, rule.pattern, -1)
    # Zipped first: inside the function each array would be made anew for every match.
    found = F.arrays_zip(matches.alias("match"), tested.alias("tested"), gaps.alias("gap"))
    steps = F.transform(F.filter(found, lambda f: f["match"].isNotNull()), lambda f: F.struct(
        F.length(f["gap"]).alias("gap"), F.length(f["match"]).alias("size"), F.length(f["tested"]).alias("tested")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN_TYPE).alias("spans"))

    def walk(state: Column, step: Column) -> Column:
        begin = state["at"] + step["gap"]
        end = begin + step["size"]
        span = F.array(F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                                F.lit(rule.kind).alias("kind"))).cast(SPAN_TYPE)
        return F.struct(end.alias("at"), F.when(
            step["tested"] >= rule.least, F.concat(state["spans"], span))
            .otherwise(state["spans"]).cast(SPAN_TYPE).alias("spans"))

    present = text.contains(rule.gate) & text.rlike(rule.pattern) if rule.gate else text.rlike(rule.pattern)
    return F.when(present, F.aggregate(steps, start, walk, lambda s: s["spans"])) \
        .otherwise(F.array().cast(SPAN_TYPE))


def find_spans(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """All spans of ``rules`` by start, then by the order of the rules."""
    return F.array_sort(F.concat(*[rule_spans(text, rule, i) for i, rule in enumerate(rules)]))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def scan_unseen(versions: DataFrame, ledger: DataFrame | None, path: str, text: str,
                rules: tuple[Rule, ...] = RULES, rule_version: int = RULE_VERSION) -> DataFrame:
    """New ledger rows: ``blob``, ``rule_version``, ``spans`` for contents the ledger lacks."""
    addressed = versions.select(F.col(path).alias("path"), F.coalesce(text, F.lit("")).alias("text")) \
        .withColumn("blob", F.sha2("text", 256))
    unseen = addressed.groupBy("blob").agg(F.min("path").alias("first_path"))
    if ledger is not None:
        unseen = unseen.join(ledger.where(F.col("rule_version") == rule_version), "blob", "left_anti")
    # One path stands for each content; rows that repeat this path and content fold again below.
    return addressed.join(unseen, "blob").where(F.col("path").eqNullSafe(F.col("first_path"))) \
        .select("blob", F.lit(rule_version).alias("rule_version"),
                find_spans(F.col("text"), rules).alias("spans"))


def join_paths(versions: DataFrame, ledger: DataFrame, path: str, text: str,
               rule_version: int = RULE_VERSION) -> DataFrame:
    """Findings of every path: ``path`` and ``spans`` (empty where its content has none)."""
    found = ledger.where((F.col("rule_version") == rule_version) & (F.size("spans") > 0)) \
        .groupBy("blob").agg(F.first("spans").alias("spans"))
    return versions.select(path, F.sha2(F.coalesce(text, F.lit("")), 256).alias("blob")) \
        .join(found, "blob", "left") \
        .select(path, "blob", F.coalesce("spans", F.array().cast(SPAN_TYPE)).alias("spans"))


def scan_history(versions: DataFrame, ledger_path: str, path: str = "path", text: str = "text",
                 first_run: bool = False) -> DataFrame:
    """Bring the ledger at ``ledger_path`` up to date and return the findings of every path.
    ``first_run`` says that the ledger does not exist yet."""
    spark = versions.sparkSession
    ledger = None if first_run else spark.read.parquet(ledger_path)
    scan_unseen(versions, ledger, path, text).write.mode("append").parquet(ledger_path)
    return join_paths(versions, spark.read.parquet(ledger_path), path, text)
