"""From raw documents to packed training sequences, in five stages.

Toxic and bad documents go, one of each group of near duplicates stays, personal data is replaced, and
what is left is packed.  ``run(spark, folder)`` applies the stages to ``documents.parquet`` in a folder
that also holds ``labels.parquet``.  Each stage's result is stored, so a lost executor costs one stage
at most.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import jaccard_join, line_quality, packing, queries, surrogates, toxicity
from contrail.llm.chunks import tokenizer_path
from contrail.llm.workers import ready_workers
from contrail.operators.lookup import small_result
from contrail.session import fresh_dir
from contrail.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    ready_workers(spark)
    model = queries.toxicity_model(docs, read_table(spark, root, "labels"))
    return docs.where(toxicity.score("text", model) < queries.SURE)


def drop_bad(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are more likely bad than good."""
    ready_workers(spark)
    model = queries.quality_model(docs, read_table(spark, root, "labels"))
    return docs.where(line_quality.score("text", model) >= 0.5)


def number_rows(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Add ``_row``, the place where a row is stored: the same each time that the rows are read."""
    try:
        return docs.withColumn("_row", F.struct(F.xxhash64("_metadata.file_path").alias("file"),
                                                F.col("_metadata.row_index").alias("at")))
    except AnalysisException:  # rows that come from no file
        path = fresh_dir(spark, "numbered") + "/rows"
        docs.write.parquet(path)
        return number_rows(spark, spark.read.parquet(path))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row of each class: the one with the least id, and of these the first stored.

    Rows are told apart by their place, so ids may repeat or be missing.
    """
    ready_workers(spark)
    rows = number_rows(spark, docs)
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")
    classes = jaccard_join.join(rows.select(order.alias("place"), "text"), id_column="place")
    others = classes.where("place <> class_id").select("place._row")
    return rows.join(small_result(others), "_row", "left_anti").select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    replaced = surrogates.replace_personal_data(docs, queries.surrogate_key(spark))
    return replaced.withColumn("n_chars", F.length("text").cast("bigint"))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    ready_workers(spark)
    return packing.pack(docs, tokenizer_path("byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line quality", drop_bad),
    ("near duplicates", drop_near_duplicates),
    ("personal data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The packed pieces of all documents that remain."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-")) + "/rows"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
