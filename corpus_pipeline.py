"""From raw documents to packed training windows.

Toxic documents go, one document of each group of near copies stays, personal data is
replaced by pseudonyms, and the rest is tokenised and packed. Each stage is written as
Parquet and read again, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import jaccard_join, packing, pseudonyms, toxicity
from ledgerlens.llm.queries import pseudonym_key
from ledgerlens.runtime import freeze, hand_over_few_texts

#: Words whose token ids a worker keeps, few because the stages before have filled the executors' memory.
REMEMBERED_WORDS = 100_000


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxicity threshold and those without text; without usable labels, all."""
    hand_over_few_texts(spark)
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    kept = model.score(docs, name="_toxicity").where(F.col("_toxicity") < model.threshold)
    return kept.drop("_toxicity")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies, that with the smallest id, and all others."""
    hand_over_few_texts(spark)
    return jaccard_join.without_near_copies(docs)


def with_pseudonyms(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Personal data and credentials replaced within their formats."""
    hand_over_few_texts(spark)
    changed = pseudonyms.pseudonymize(docs, pseudonym_key(spark))
    return changed.withColumn("n_chars", F.length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in windows of up to 4,096 tokens."""
    hand_over_few_texts(spark)
    return packing.pack_documents(docs, remembered=REMEMBERED_WORDS)


STAGES = [
    ("toxicity", without_toxic),
    ("near copies", without_near_copies),
    ("pseudonyms", with_pseudonyms),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; returns the last stage's rows."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = freeze(stage(spark, docs, sf_dir))
    return docs
