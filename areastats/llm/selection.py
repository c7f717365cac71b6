"""Keeping the rows that an operator chose, without moving those it didn't look at."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Places for marks of keys: 2 MB, whatever the number of keys.  With very many keys most rows
# are possible ones, which costs time but loses nothing.
SIEVE_BITS = 24


def sift(rows: DataFrame, key: str, wanted: DataFrame, wanted_key: str) -> tuple[DataFrame, DataFrame]:
    """``(possible, others)``: the rows of ``rows`` whose key may be one of ``wanted``, and those
    whose key certainly isn't.

    Every wanted key sets a bit at a place given by its hash, and all executors get these
    bits.  So a join with ``wanted`` needs to shuffle the possible rows only; they include
    some whose key merely shares its place with a wanted one.
    """
    def place(column: Column) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(1 << SIEVE_BITS)) + 1

    marks = wanted.select(place(F.col(wanted_key)).alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    at = place(rows[key])
    joined = rows.join(F.broadcast(marks), F.bitmap_bucket_number(at) == marks["bucket"], "left")
    position = F.bitmap_bit_position(at)
    byte = F.conv(F.hex(F.substring(marks["bits"], (F.floor(position / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("long")
    marked = F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False))
    columns = [rows[name] for name in rows.columns]
    return joined.filter(marked).select(*columns), joined.filter(~marked).select(*columns)


def chosen_rows(documents: DataFrame, verdicts: DataFrame, key: str, content: Column) -> DataFrame:
    """The rows of ``documents`` that ``verdicts`` (key, content, kept) keeps, with their
    columns.

    ``content`` computes from a document what the verdicts call so; together with the key
    it tells rows apart.  Of rows that agree in both, one stays if any was kept.
    ``verdicts`` should be stored, as it is read several times.
    """
    kept = verdicts.filter("kept").select("key", "content")
    gone = verdicts.filter("NOT kept").select("key", "content")
    again = gone.intersect(kept)
    possible, others = sift(documents, key, gone, "key")

    def same(rows: DataFrame) -> Column:
        return possible[key].eqNullSafe(rows["key"]) & content.eqNullSafe(rows["content"])

    stay = others.unionByName(possible.join(gone, same(gone), "left_anti"))
    if again.isEmpty():
        return stay
    return stay.unionByName(possible.join(again, same(again), "left_semi")
                            .withColumn("_content", content).dropDuplicates([key, "_content"]).drop("_content"))
