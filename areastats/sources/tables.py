"""Declared schemas of the complaint database tables and a lazy table loader.

Tables are read with these schemas rather than inferred ones, so a file with a
drifted type fails loudly instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _D, _B, _TS = (T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType(),
                        T.TimestampNTZType())


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "allegation": _schema(("crid", _S), ("incident_date", _TS), ("is_officer_complaint", _B),
                          ("beat_id", _L), ("location", _S), ("add1", _S), ("add2", _S),
                          ("city", _S), ("summary", _S), ("updated_at", _TS)),
    "allegation_area": _schema(("allegation_id", _S), ("area_id", _L)),
    "area": _schema(("id", _L), ("name", _S), ("area_type", _S), ("median_income", _S),
                    ("polygon", T.ArrayType(T.ArrayType(T.ArrayType(_D))))),
    "race_population": _schema(("id", _L), ("area_id", _L), ("race", _S), ("count", _L)),
    "police_unit": _schema(("id", _L), ("unit_name", _S), ("description", _S)),
    "allegation_category": _schema(("id", _L), ("category_code", _S), ("category", _S),
                                   ("allegation_name", _S)),
    "complainant": _schema(("id", _L), ("allegation_id", _S), ("gender", _S), ("race", _S),
                           ("age", _L)),
    "officer": _schema(("id", _L), ("first_name", _S), ("last_name", _S), ("gender", _S),
                       ("race", _S), ("birth_year", _L), ("appointed_date", _TS),
                       ("resignation_date", _TS), ("last_unit_id", _L), ("rank", _S),
                       ("active", _S)),
    "officer_history": _schema(("id", _L), ("officer_id", _L), ("unit_id", _L),
                               ("effective_date", _TS), ("end_date", _TS)),
    "officer_allegation": _schema(("id", _L), ("allegation_id", _S), ("officer_id", _L),
                                  ("allegation_category_id", _L), ("start_date", _TS),
                                  ("end_date", _TS), ("recc_finding", _S),
                                  ("final_finding", _S), ("final_outcome", _S),
                                  ("disciplined", _B)),
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the tables of one database folder: ``Tables(spark, d).allegation``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]
