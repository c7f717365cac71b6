"""Writing results: Parquet tables and CSV exports with a header line.

Every run writes into a folder of its own below the shared folder (see
``areastats.session.new_run_dir``); the newest run is the current table.  Jobs
never delete: an interrupted run leaves an incomplete folder without a
``_SUCCESS`` marker, and a rerun simply writes a new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet folder and return the table read back from it
    (which also cuts the lineage of everything that produced it)."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header line.  Doubles are written with their
    shortest exact text, so a read with the same schema gives the same values."""
    (df.write.mode("errorifexists").option("header", True)
     .option("nullValue", "").option("emptyValue", '""').csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder with a header line using a declared schema (never inferred)."""
    return (spark.read.schema(schema).option("header", True).option("nullValue", "")
            .option("mode", "FAILFAST").csv(path))
