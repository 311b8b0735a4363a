"""One runnable job per operator: ``job(spark, root)`` reads the tables under ``root``."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import (bpe, collocations, jaccard_join, line_quality, packing, secret_scan, source_audit, source_mix,
                          surrogates, toxicity, url_filter, vector_search)
from contrail.llm.chunks import tokenizer_path
from contrail.llm.workers import ready_workers
from contrail.sources.tables import read_table

SURE = 0.7  # the score from which a document counts as toxic, or as good

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids, and of the bytes that they decode to."""
    ready_workers(spark)
    ranks = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    ids = bpe.encode(read_table(spark, root, "documents"), ranks)
    return ids.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                      F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
                      F.sha2(bpe.decode("token_ids", ranks), 256).alias("decoded_sha256"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's url may be used, and by which rule."""
    return url_filter.judge(read_table(spark, root, "pages"), url_filter.rule_table(spark, URL_RULES))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document: counts of the main kinds, and the spans of all kinds."""
    ready_workers(spark)
    found = secret_scan.scan(read_table(spark, root, "documents"))
    kinds = ("assign", "access", "hex")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    return found.select(
        "doc_id",
        *map(count, kinds),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(*kinds))), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces, packed into sequences of 2,048 tokens."""
    ready_workers(spark)
    return packing.pack(read_table(spark, root, "documents"), tokenizer_path("byte_bpe_50k.tiktoken"))


def held_out(folds: int, fold: int) -> Column:
    """Whether a document's label is kept for testing."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds)) == fold


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Model:
    """Learned from two thirds of the labels."""
    return toxicity.fit(docs, labels.where(~held_out(3, 1)))


def quality_model(docs: DataFrame, labels: DataFrame) -> line_quality.Model:
    """Learned from three quarters of the labels."""
    return line_quality.fit(docs, labels.where(~held_out(4, 2)))


def _judged(scored: DataFrame, tested: Column) -> DataFrame:
    return scored.select("doc_id", tested.alias("held_out"), "score",
                         (F.col("score") >= SURE).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic."""
    ready_workers(spark)
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    scores = toxicity.score("text", toxicity_model(docs, labels))
    return _judged(docs.select("doc_id", scores.alias("score")), held_out(3, 1))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is of good quality."""
    ready_workers(spark)
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    scores = line_quality.score("text", quality_model(docs, labels))
    return _judged(docs.select("doc_id", scores.alias("score")), held_out(4, 2))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each document's class of near duplicates and its number of links to others."""
    ready_workers(spark)
    return jaccard_join.join(read_table(spark, root, "documents"))


def documents_without_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """All documents with personal data replaced; the key comes from ``spark.contrail.surrogateKey``."""
    return surrogates.replace_personal_data(read_table(spark, root, "documents"), surrogate_key(spark))


def surrogate_key(spark: SparkSession) -> str:
    """The session's key for replacements; without one, the session draws its own."""
    name = "spark.contrail.surrogateKey"
    if not spark.conf.get(name, ""):
        spark.conf.set(name, secrets.token_hex(16))
    return spark.conf.get(name)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    ready_workers(spark)
    return vector_search.search(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep together most."""
    ready_workers(spark)
    return collocations.collocations(read_table(spark, root, "documents"))


def weighted_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    mixed = source_mix.mix(read_table(spark, root, "documents"))
    taken = F.aggregate("draws", F.lit(0).cast("long"), lambda total, draw: total + draw["words"])
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that set each source apart."""
    ready_workers(spark)
    return source_audit.audit(read_table(spark, root, "documents"))
