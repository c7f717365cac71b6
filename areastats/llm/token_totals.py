"""Token totals that follow changes of the corpus.

A batch of changes holds signed counts: plus for a new document, minus for a deleted one,
and both for a revised one.  Only the batch is summed up and added to the totals so far.
Each batch has a name; the totals and the names of the batches in them change together,
so a batch that is sent again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.sources.files import write_parquet
from areastats.sources.versions import Versions

DIMENSIONS = ["source", "lang", "tokenizer"]
TOTALS = "source string, lang string, tokenizer string, n_docs long, n_tokens long"


def inserted(counts: DataFrame) -> DataFrame:
    """Changes for new documents.  ``counts`` has a row for each document with source,
    lang, tokenizer and n_tokens; further columns are ignored."""
    return counts.select(*DIMENSIONS, F.lit(1).cast("long").alias("n_docs"),
                         F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens"))


def deleted(counts: DataFrame) -> DataFrame:
    """Changes for documents that are gone, from the counts they had."""
    return inserted(counts).withColumns({"n_docs": -F.col("n_docs"), "n_tokens": -F.col("n_tokens")})


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes for documents with new counts, which may have moved to another group."""
    return deleted(before).unionByName(inserted(after))


class TokenTotals:
    """Totals by source, language and tokenizer version, stored below ``path``.

    Null sources, languages and versions form groups of their own.  Groups without
    documents and tokens are left out.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._versions = spark, Versions(spark, path)

    def _read(self, folder: str | None) -> DataFrame:
        if folder is None:
            return self._spark.createDataFrame([], TOTALS)
        return self._spark.read.schema(TOTALS).parquet(f"{folder}/totals")

    def _batches(self, folder: str | None) -> DataFrame:
        if folder is None:
            return self._spark.createDataFrame([], "batch string")
        return self._spark.read.schema("batch string").parquet(f"{folder}/batches")

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Add ``changes`` to the totals, unless a batch of this name is in them already.
        Returns whether they were added.  Several writers may commit at once."""
        if not self._batches(self._versions.latest()[1]).filter(F.col("batch") == batch).isEmpty():
            return False
        delta = write_parquet(_summed(changes), f"{self._versions.new_folder()}/delta")
        while True:
            number, last = self._versions.latest()
            batches = self._batches(last)
            if not batches.filter(F.col("batch") == batch).isEmpty():
                return False
            folder = self._versions.new_folder()
            write_parquet(_summed(self._read(last).unionByName(delta)).coalesce(1), f"{folder}/totals")
            write_parquet(batches.unionByName(self._spark.range(1).select(F.lit(batch).alias("batch"))).coalesce(1),
                          f"{folder}/batches")
            if self._versions.publish(number + 1, folder):
                return True

    def totals(self) -> DataFrame:
        """Columns source, lang, tokenizer, n_docs and n_tokens."""
        return self._read(self._versions.latest()[1])


def _summed(changes: DataFrame) -> DataFrame:
    return (changes.groupBy(*DIMENSIONS).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
            .filter("n_docs != 0 OR n_tokens != 0"))
