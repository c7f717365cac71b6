"""Named jobs over a complaint database folder: each takes ``(spark, base_dir)``.

``base_dir`` holds one Parquet dataset per table (``<base_dir>/<table>.parquet``).
"""
