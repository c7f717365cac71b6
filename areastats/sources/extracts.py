"""CSV extracts with broken lines: sound records are loaded, broken ones kept as they stood.

A text field is in double quotes, with quotes inside doubled, and may hold line breaks.  An
empty field is NULL, an empty pair of quotes an empty text.  Since a record can span lines,
each file is read by one task; extracts of many files are read in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from areastats.session import new_run_dir
from areastats.sources.files import write_parquet

BROKEN = "_broken"
# Stands for an empty field while reading, so it differs from an empty text.
NOTHING = "null"
FORMAT = {"quote": '"', "escape": '"', "lineSep": "\n", "nullValue": NOTHING, "emptyValue": "",
          "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "maxCharsPerColumn": "-1",
          "mode": "PERMISSIVE", "columnNameOfCorruptRecord": BROKEN}


def load_extract(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """``(sound, broken)`` records of the CSV files at ``path``, which start with a header line.

    A sound record has a field for each column of ``schema``, readable as its type.  The others
    are returned as ``record, reason``: their text and what is wrong.
    """
    with_broken = T.StructType([*schema.fields, T.StructField(BROKEN, T.StringType())])
    read = spark.read.schema(with_broken).options(**FORMAT, header=True, multiLine=True).csv(path)
    # Stored whole first: Spark checks only the fields that a query asks for.
    checked = write_parquet(read, f"{new_run_dir(spark, 'extract')}/checked")
    as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields] + [T.StructField(BROKEN, T.StringType())])
    fields = F.from_csv(F.col(BROKEN), as_text.simpleString()[len("struct<"):-1].replace(":", " "), FORMAT)
    reason = F.when(fields[BROKEN].isNotNull(), "wrong number of fields").otherwise("unreadable value")
    return (checked.filter(F.col(BROKEN).isNull()).drop(BROKEN),
            checked.filter(F.col(BROKEN).isNotNull()).select(F.col(BROKEN).alias("record"), reason.alias("reason")))
