"""From raw documents to training tokens, in stages that are stored one after the other.

Each stage takes (spark, documents, base_dir) and returns what the next one works on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.llm import bpe, exact_dedup, jaccard_join, jobs, quality
from areastats.llm.token_blocks import small_batches
from areastats.session import new_run_dir
from areastats.sources.files import write_parquet


def good_text(spark: SparkSession, documents: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    judged = documents.withColumn("_kept", quality.judge(F.col("text"))["kept"])
    return judged.filter("_kept").select(*documents.columns)


def without_copies(spark: SparkSession, documents: DataFrame, base_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_copies(documents, "doc_id", "text")


def without_near_copies(spark: SparkSession, documents: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of similar texts."""
    return jaccard_join.drop_similar(documents, "doc_id", "text")


def mixed(spark: SparkSession, documents: DataFrame, base_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; repeated rows are taken alike."""
    row = F.struct("doc_id", F.xxhash64("text"))
    taken = jobs.mixed_documents(documents.withColumn("doc_id", row)).filter("taken > 0").groupBy(
        F.col("doc_id").alias("_row")).agg(F.max(F.expr("taken div size")).alias("_times"))
    joined = documents.withColumn("_row", row).join(taken, "_row")
    return joined.withColumn("_time", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_times")))).select(*documents.columns)


def tokens(spark: SparkSession, documents: DataFrame, base_dir: str) -> DataFrame:
    """Token ids (little-endian unsigned 32-bit integers) in place of the text."""
    ids = jobs.tokenizer(spark).encode(F.col("text"))
    return documents.select("doc_id", "lang", "source", ids.alias("ids")).withColumn("n_tokens", bpe.count_tokens(F.col("ids")))


STAGES = [
    ("quality rules", good_text),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed),
    ("tokens", tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in ``base_dir``."""
    folder = new_run_dir(spark, "corpus_pipeline")
    documents = spark.read.parquet(f"{base_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        with small_batches(spark):  # whole texts go to Python and back
            documents = write_parquet(stage(spark, documents, base_dir), f"{folder}/{number}")
    return documents
