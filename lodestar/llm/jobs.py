"""The corpus operations applied to a folder of Parquet tables: ``job(spark, base_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm import chat, decontaminate, html_text, language, mixing, near_copies, quality, reshard, secrets
from lodestar.llm import toxicity as toxic_words
from lodestar.sources.tables import table_path

OLD_SHARDS = 12
NEW_SHARDS = 16
MIXTURE = {"clean": 0.95, "noise": 0.03, "toxic": 0.02}


def _read(spark: SparkSession, base_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name)).select(*columns)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    found = html_text.extract_text(_read(spark, base_dir, "pages", "page_id", "url", "html"))
    return found.select("row.*", "text", F.length("text").cast("long").alias("n_chars"))


def _held_out(doc_id: str) -> F.Column:
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document. A third of the ids is held out: their labels teach nothing."""
    docs, labels = _read(spark, base_dir, "documents", "doc_id", "text"), _read(spark, base_dir, "labels", "doc_id", "toxic")
    lexicon = toxic_words.fit_lexicon(docs, labels.where(~_held_out("doc_id")))
    return toxic_words.toxicity_scores(docs, lexicon).select(
        "row.doc_id", _held_out("row.doc_id").alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def formatted_chats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every conversation with repaired roles, rendered for training."""
    return chat.format_chats(_read(spark, base_dir, "conversations", "conv_id", "turn", "role", "text"))


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind and all spans."""
    found = secrets.find_secrets(_read(spark, base_dir, "documents", "doc_id", "text"))
    spans = F.col("secrets")
    return found.select(
        "row.doc_id", *(secrets.count_of(spans, rule.kind).alias(f"n_{rule.kind}") for rule in secrets.RULES),
        F.sha2(secrets.described(spans), 256).alias("base_sha256"), secrets.described(spans).alias("spans"))


def domain_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """``doc_id`` and ``domain`` of the labelled documents: toxic, noise (low quality) or clean."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "noise").otherwise("clean")
    return _read(spark, base_dir, "labels", "doc_id", "quality", "toxic").select("doc_id", domain.alias("domain"))


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Domain shares, rate and copies of every document for the target mixture."""
    docs = _read(spark, base_dir, "documents", "doc_id", "text")
    mixture = mixing.mix(docs, domain_labels(spark, base_dir), MIXTURE, "clean", keep=["doc_id"])
    return mixture.select("row.doc_id", "tokens", "shares", "rate", "copies")


def source_shard(source: str = "source") -> F.Column:
    """The shard in which a document lies before resharding: each source has one."""
    return F.pmod(F.xxhash64(source), F.lit(OLD_SHARDS))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 16 shards of near-equal size, moved from uneven shards by source."""
    docs = _read(spark, base_dir, "documents", "doc_id", "text", "source")
    placed = reshard.reshard(docs, source_shard(), OLD_SHARDS, NEW_SHARDS).select(
        "row.doc_id", "size", F.crc32(F.coalesce("row.text", F.lit(""))).alias("text_crc32"), "shard", "old_shard", "block")
    return reshard.with_slots(placed, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "old_shard")


def near_copy_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash of every document and the smallest ``doc_id`` of its near-copy group."""
    grouped = near_copies.near_copy_groups(_read(spark, base_dir, "documents", "doc_id", "text"))
    first = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(first, "group").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts behind the quality rules and the verdict of the cascade for every document."""
    return quality.quality_report(_read(spark, base_dir, "documents", "doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rejected_by")


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document that stand in benchmark items, and which items."""
    docs = _read(spark, base_dir, "documents", "doc_id", "text")
    found = decontaminate.find_test_items(docs, _read(spark, base_dir, "benchmark", "item_id", "text"))
    return found.select(
        "row.doc_id", "found.n_words", decontaminate.n_hit().alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("found.items"), ","), 256).alias("items_sha256"),
        decontaminate.contaminated().alias("contaminated"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, ``und`` without letters. A fifth of the ids is held out: their labels teach nothing."""
    docs = _read(spark, base_dir, "documents", "doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    models = language.fit_models(docs.where(~held_out).select("text", "lang"))
    found = language.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), models)
    return found.select("row.*", F.coalesce("language", F.lit("und")).alias("lang_pred"), "score", "rejected")
