"""The lookup join gives the same rows on every path: broadcast, or hot keys
split off before a shuffle join."""

from kvitto.operators.joins import hot_keys, join_lookup


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_hot_keys_are_bounded(spark):
    left = spark.createDataFrame([("hot", i) for i in range(600)] + [(f"k{i}", i) for i in range(400)],
                                 "k string, v int")
    assert [r.k for r in hot_keys(left, "k", share_inverse=10).collect()] == ["hot"]


def test_split_join_matches_plain_join(spark):
    # One key holds a third of the left rows; some keys have no lookup row.
    left = spark.createDataFrame([("hot", i) for i in range(300)] + [(f"k{i % 50}", i) for i in range(600)]
                                 + [(None, -1)], "k string, v int")
    lookup = spark.createDataFrame([("hot", "H")] + [(f"k{i}", f"V{i}") for i in range(40)], "k string, name string")
    for how in ("inner", "left", "left_semi", "left_anti"):
        plain = left.join(lookup, "k", how)
        assert _rows(join_lookup(left, lookup, "k", how, max_rows=0)) == _rows(plain)
        assert _rows(join_lookup(left, lookup, "k", how)) == _rows(plain)
