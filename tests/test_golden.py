"""Small worked cases of the planning and counting operators."""

import pytest
from pyspark.sql import functions as F

from keyranges.operators import counts, discover, filters
from keyranges.operators.assign import range_table
from keyranges.operators.audit import audit_ranges
from keyranges.operators.prefix_tree import pack_sorted


def keys_df(spark, keys):
    return spark.createDataFrame([(k,) for k in keys], "k string")


def plan(df, target):
    return [tuple(r) for r in discover.balanced_ranges(df, "k", target_rows=target)
            .orderBy("range_id").collect()]


GOLDEN = {
    "even spread": ("apple apricot banana blueberry cherry date".split(),
                    [(0, "", "b", 2), (1, "b", "c", 2), (2, "c", None, 2)]),
    "hot key": (["a"] + ["m"] * 6 + ["z"],
                [(0, "", "m", 1), (1, "m", "z", 6), (2, "z", None, 1)]),
    "least key prefixes the greatest": ("1 10 11 12 13 14".split(),
                                        [(0, "", "11", 2), (1, "11", "13", 2), (2, "13", None, 2)]),
    "adjacent keys": (["a"] * 3 + ["b"] * 3, [(0, "", "b", 3), (1, "b", None, 3)]),
    "count moved by a split": ("a ba bb bc c".split(),
                               [(0, "", "bb", 2), (1, "bb", "c", 2), (2, "c", None, 1)]),
    "empty and null keys": (["", "a", "b", None], [(0, "", "b", 2), (1, "b", None, 1)]),
    "unicode": (["Z", "a", "é", "中", "～", "😀"],
                [(0, "", "é", 2), (1, "é", "～", 2), (2, "～", None, 2)]),
}


@pytest.mark.parametrize("case", sorted(GOLDEN))
def test_balanced_golden(spark, case):
    keys, expected = GOLDEN[case]
    assert plan(keys_df(spark, keys), 2) == expected


def test_no_rows_gives_no_ranges(spark):
    assert plan(keys_df(spark, []), 2) == []


def test_numbered_filter_keeps_canonical_text_only(spark):
    keys = ["1", "01", " 1", "+1", "1.0", "5", "6", "-1", "-0", "0", "x", "", None, "99999999999"]
    got = filters.numbered_key_filter(keys_df(spark, keys), "k", -1, 5)
    assert sorted(r["k"] for r in got.collect()) == sorted(["1", "5", "-1", "0"])


def test_numbered_counts_keep_zeros_and_empty_domain(spark):
    df = keys_df(spark, ["1", "1", "3"])
    got = [tuple(r) for r in counts.numbered_key_counts(df, "k", 1, 3).orderBy("bucket").collect()]
    assert got == [(0, 1, 2), (1, 2, 0), (2, 3, 1)]
    assert counts.numbered_key_counts(df, "k", 3, 1).count() == 0


def test_row_budget(spark):
    df = keys_df(spark, list("abcdef"))
    assert tuple(counts.row_budget(df).first()) == (6, 20, 1)
    with pytest.raises(ValueError):
        counts.row_budget(df, rows_per_second=10)


@pytest.mark.parametrize("keys,prefix", [(["ab", "abz"], "ab"), (["apple", "date"], ""),
                                         (["abc", "abd"], "ab"), (["same", "same"], "same"),
                                         ([None], "")])
def test_common_prefix(spark, keys, prefix):
    got = counts.common_prefix_of(keys_df(spark, keys), "k").first()
    assert (got["prefix"], got["prefix_len"]) == (prefix, len(prefix))


def test_prefix_split_even_spread(spark):
    df = keys_df(spark, "apple apricot banana blueberry cherry date".split())
    got = [tuple(r) for r in discover.prefix_split(df, "k").orderBy("range_id").collect()]
    assert got == [(0, "", "b", 2), (1, "b", "c", 2), (2, "c", "d", 1), (3, "d", None, 1)]


def test_stitch_closes_gaps(spark):
    df = keys_df(spark, "apple apricot banana blueberry cherry date".split())
    got = discover.stitch_ranges(df, "k", range_table(spark, [("a", "b"), ("c", "d")]))
    assert [tuple(r) for r in got.orderBy("range_id").collect()] == [(0, "", "b", 2), (1, "b", None, 4)]


def test_packing_rule():
    import pandas as pd
    pdf = pd.DataFrame({"lo": list("abcdefgh"), "rows": [0, 3, 0, 2, 1, 9, 0, 1],
                        "weight": [0, 3, 0, 2, 1, 9, 0, 1]})
    assert pack_sorted(pdf, 5)["n_rows"].tolist() == [5, 1, 9, 1]


def test_audit_reports_mismatch_and_unassigned(spark):
    df = keys_df(spark, "apple apricot banana blueberry cherry date".split())
    ranges = spark.createDataFrame([(0, "a", "b", 2), (1, "c", "d", 2)],
                                   "range_id int, lo string, hi string, planned_rows bigint")
    got = {r["range_id"]: (r["actual_rows"], r["ok"]) for r in audit_ranges(df, "k", ranges).collect()}
    assert got == {0: (2, True), 1: (1, False), -1: (3, False)}


def test_oversize_tells_hot_key(spark):
    df = keys_df(spark, ["a"] + ["m"] * 6 + ["n", "z"])
    ranges = range_table(spark, [(0, "", "m"), (1, "m", "o"), (2, "o", None)])
    got = [tuple(r) for r in counts.oversize_ranges(df, "k", ranges, target_rows=3).collect()]
    assert got == [(1, 7, "m", "n", False)]
    one = range_table(spark, [(0, "m", "n")])
    assert counts.oversize_ranges(df, "k", one, target_rows=3).first()["single_key"] is True


def test_key_filters(spark):
    df = keys_df(spark, ["4", "5", "9", ":", "A", "`", "a", "f", None])
    assert sorted(r["k"] for r in filters.key_range_filter(df, "k", "5", "a").collect()) == \
        sorted(["5", "9", ":", "A", "`"])
    assert filters.key_equals_filter(df, "k", "a").count() == 1
    with pytest.raises(ValueError):
        filters.key_equals_filter(df, "k", None)
    assert df.where(F.col("k").isNull()).count() == 1
