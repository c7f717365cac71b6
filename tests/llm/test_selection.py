from areastats.llm import selection


def test_sift_never_misses_a_wanted_row(spark, monkeypatch):
    rows = spark.createDataFrame([(k, "x", k % 3) for k in range(3000)] + [(None, "y", 0)], "key long, bits string, bucket long")
    wanted = spark.createDataFrame([(k,) for k in range(0, 3000, 10)] + [(None,), (0,)], "key long")
    want = {*range(0, 3000, 10), None}
    for bits, most in ((selection.SIEVE_BITS, len(want)), (10, 3001)):
        monkeypatch.setattr(selection, "SIEVE_BITS", bits)
        possible, others = (part.collect() for part in selection.sift(rows, "key", wanted, "key"))
        assert want <= {r.key for r in possible} and len(possible) <= most and len(possible) + len(others) == 3001
        assert others[0].bits == "x"


def test_nothing_wanted(spark):
    possible, others = selection.sift(spark.range(5), "id", spark.range(0), "id")
    assert possible.count() == 0 and others.count() == 5
