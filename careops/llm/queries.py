"""The corpus operators applied to a folder of tables.

Every function takes the session and a folder that holds `documents` and,
where needed, `benchmark`, `labels`, `pages` or `embeddings`, and covers the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careops.llm import (decontamination, language_model, mixing, phrases, pii, repeats, secrets, simhash,
                         toxicity, url_filter, whitening)
from careops.llm.spans import count_kind, listed

#: Which pages to keep: host and start of path, longest match first.
PAGE_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
              ("net/es/", "block"), ("net/fr/", "block")]
FOLDS = 5


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(key: str = "doc_id") -> Column:
    """A fixed fifth of the documents, 0 to 4, by checksum of the key."""
    return F.crc32(F.col(key).cast("string")) % FOLDS


def _span_report(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts and a digest of the kinds found by their form, and all spans as text."""
    formal = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *(count_kind(F.col("spans"), k).alias(f"n_{k}") for k in kinds),
                        F.sha2(listed(formal), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts per kind and all positions."""
    return _span_report(pii.find_personal_data(_table(spark, folder, "documents")), pii.BASE_KINDS)


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials and random-looking tokens in every document, with their positions."""
    return _span_report(secrets.find_secrets(_table(spark, folder, "documents")), secrets.BASE_KINDS)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per document how many words lie in benchmark passages, and whether that is too many."""
    found = decontamination.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document what remains when passages that stand earlier in the corpus are removed."""
    return repeats.remove_repeats(_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to keep, by the rules for their address."""
    return url_filter.judge_addresses(_table(spark, folder, "pages"), spark.createDataFrame(
        PAGE_RULES, "rule string, verdict string"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; one fold of the labels is held out to measure accuracy."""
    docs, held_out = _table(spark, folder, "documents"), _fold() == 0
    model = toxicity.fit_on_sample(docs, _table(spark, folder, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "passages")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document; one fold is held out of training."""
    held_out = _fold() == 1
    return language_model.score_documents(_table(spark, folder, "documents"), ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in proportions that keep the largest source from dominating."""
    return mixing.mix_sources(_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the smallest id among its near-duplicates."""
    return simhash.near_duplicates(_table(spark, folder, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language."""
    return phrases.mine_phrases(_table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding in its four strongest components, one row for each."""
    found = whitening.whiten(_table(spark, folder, "embeddings"))
    return found.select("*", F.posexplode("whitened").alias("at", "value")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", F.expr("try_cast(deviation AS long)").alias("deviation"),
        F.col("value").alias("whitened"), F.col("explained")[F.col("at")].alias("explained"), "identity_error")
