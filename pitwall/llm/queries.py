"""Jobs that apply the text operators to whole tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.config import run_dir
from pitwall.llm import (
    decontamination, exact_dedup, html_text, language_id, licence_scan, phrases, secret_scan, sequence_packing, sharding,
    token_output, url_filters)
from pitwall.llm.near_duplicates import near_duplicate_classes
from pitwall.llm.tables import read_columns, stored
from pitwall.llm.tokens import vocabulary

SHARDS = 40

URL_RULES = """SELECT * FROM VALUES
    ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
    AS rules(host, path, verdict)"""


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document in one of 40 shards of nearly equal size, through a stored slot map."""
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "text")
    records = stored(docs.select(
        "doc_id", sharding.record_bytes(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        sharding.virtual_slot(F.col("doc_id")).alias("virtual_slot")), "records")
    maps = f"{run_dir(spark, 'slot-maps')}/maps"
    sharding.save_map(sharding.balanced_map(sharding.slot_totals(records), SHARDS), maps)
    placed = sharding.place_records(records, sharding.load_map(spark, maps, 1), "doc_id")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "map_version")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the document that stays of those with its text."""
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "text")
    return exact_dedup.mark_copies(docs, text_sha256=exact_dedup.text_digest(F.col("text")))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, with a new ledger of scanned contents."""
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "text")
    ledger = f"{run_dir(spark, 'secret-ledger')}/ledger"
    found = secret_scan.scan_history(docs, ledger, path="doc_id", first_run=True)
    kinds = [rule.kind for rule in secret_scan.BASE]
    base = F.filter("spans", lambda s: s["kind"].isin(kinds))
    return found.select(
        "doc_id", *[F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
                    for kind in kinds],
        F.sha2(secret_scan.span_text(base), 256).alias("base_sha256"),
        secret_scan.span_text(F.col("spans")).alias("spans"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document in sequences of 4096 tokens."""
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "text")
    return sequence_packing.pack(docs, vocabulary())


def document_token_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as packed rows of 4096 token ids."""
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "text")
    return token_output.packed_rows(docs, vocabulary(), end_id=49407, id_type="<u2")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the class of documents that nearly equal it."""
    return near_duplicate_classes(read_columns(spark, tables_dir, "documents", "doc_id", "text"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model trained on three quarters of them."""
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "text", "lang")
    model = language_id.train_on_fold(docs)
    return docs.select("doc_id", (~language_id.training_fold(F.col("doc_id"))).alias("held_out"),
                       language_id.predicted(model, F.col("text")).alias("_found")) \
        .select("doc_id", "held_out", F.col("_found.lang").alias("lang_pred"), "_found.score")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that occur in documents, also slightly changed."""
    return decontamination.find_items(read_columns(spark, tables_dir, "documents", "doc_id", "text"),
                                      read_columns(spark, tables_dir, "benchmark", "item_id", "text"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_columns(spark, tables_dir, "pages", "page_id", "url", "html")
    return pages.select("page_id", "url", html_text.main_text(F.col("html")).alias("text")) \
        .withColumn("n_chars", F.length("text").cast("long"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document states."""
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "text")
    model = licence_scan.train(licence_scan.background_sample(docs, "doc_id", "text"))
    return licence_scan.document_licences(docs, model)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and the rule that says so."""
    pages = read_columns(spark, tables_dir, "pages", "page_id", "url")
    return url_filters.judge(pages, spark.sql(URL_RULES)).select("page_id", "host", "path", "rule", "verdict")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of two to four words that stand out in each language."""
    return phrases.collocations(read_columns(spark, tables_dir, "documents", "text", "lang"))
