"""Corpus queries: functions of (spark, folder of Parquet tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import fill_in_middle, jaccard_join, packing, page_text, piece_scan, pseudonyms, sketches, token_matrices, top_scores, toxicity

#: The key of the pseudonyms where the session sets none; production runs set their own.
DEMONSTRATION_KEY = "demonstration"


def pseudonym_key(spark: SparkSession) -> str:
    return spark.conf.get("spark.ledgerlens.pseudonymKey", DEMONSTRATION_KEY)


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def pseudonymous_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents with personal data and credentials replaced by linked pseudonyms."""
    return pseudonyms.pseudonymize(table(spark, sf_dir, "documents"), pseudonym_key(spark)).withColumn("n_chars", F.length("text").cast("long"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents linked by a shingle similarity of at least 0.75."""
    return jaccard_join.similar_documents(table(spark, sf_dir, "documents"))


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Piece ids of all documents, in one part or, for giant ones, several."""
    return piece_scan.encode_pieces(table(spark, sf_dir, "documents"))


def training_matrices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as binary rows of 2,048 token ids."""
    return token_matrices.token_matrices(table(spark, sf_dir, "documents"))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents and of an edited version, with their likeness."""
    return sketches.edited_likeness(table(spark, sf_dir, "documents"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document, from a model fitted on three quarters of the labels."""
    docs = table(spark, sf_dir, "documents")
    model = toxicity.fit_toxicity(docs, table(spark, sf_dir, "labels"))
    scored = model.score(docs.select("doc_id", "text"))
    return scored.select("doc_id", toxicity.held_out().alias("held_out"), "score", (F.col("score") >= model.threshold).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return top_scores.best_matches(table(spark, sf_dir, "embeddings"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into windows of at most 4,096 tokens."""
    return packing.pack_documents(table(spark, sf_dir, "documents"))


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_main_text(table(spark, sf_dir, "pages"))


def fill_in_middle_samples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle sample, with digests of the sample and of the text restored from it."""
    samples = fill_in_middle.fill_in_middle(table(spark, sf_dir, "documents"))
    back = fill_in_middle.restored_text("output", "form")
    return samples.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", F.sha2(back, 256).alias("restored_sha256"))
