"""Jobs whose result is a law, an estimate or text: checked against plain
computations over the same exports (sf0.01)."""

import unicodedata

import pytest

from keyranges import jobs
from keyranges.plans import stored
from keyranges.functions.keys import WHITE_SPACE
from keyranges.oracle import duckdb_connection

import brute


@pytest.fixture(scope="module")
def duck(sf001):
    return duckdb_connection(sf001)


def column(duck, sql):
    return [r[0] for r in duck.execute(sql).fetchall()]


def test_key_variant_groups(spark, sf001, duck):
    counts = dict(duck.execute("SELECT pk, count(*) FROM collection_docs WHERE pk IS NOT NULL GROUP BY pk").fetchall())
    folded = {}
    for v in counts:
        f = unicodedata.normalize("NFC", v).strip(WHITE_SPACE).lower()
        folded.setdefault(f, []).append(v)
    want = {f: (len(vs), sum(counts[v] for v in vs), sorted(vs)) for f, vs in folded.items() if len(vs) > 1}
    got = {r["folded_key"]: (r["n_variants"], r["n_rows"], r["variants"])
           for r in jobs.key_variant_groups(spark, sf001).collect()}
    assert got == want


def test_key_quality_check(spark, sf001, duck):
    rows = duck.execute("SELECT _id, pk FROM collection_docs").fetchall()

    def rules(v):
        if v is None:
            return {"null"}
        out = set()
        if v == "":
            out.add("empty")
        if v and (v[0] in WHITE_SPACE or v[-1] in WHITE_SPACE):
            out.add("edge_space")
        if any(ord(c) <= 0x1F or 0x7F <= ord(c) <= 0x9F for c in v):
            out.add("control")
        if unicodedata.normalize("NFC", v) != v:
            out.add("not_nfc")
        if any(ord(c) > 0x7F for c in v):
            out.add("non_ascii")
        if any(ord(c) > 0xFFFF for c in v):
            out.add("astral")
        return out

    want = {}
    for i, name in enumerate(["_id", "pk"]):
        for rule in ["null", "empty", "edge_space", "control", "not_nfc", "non_ascii", "astral"]:
            hit = [r[i] for r in rows if rule in rules(r[i])]
            want[(name, rule)] = (len(hit), 0 if rule == "null" else len(set(hit)))
    got = {(r["column_name"], r["rule"]): (r["n_rows"], r["n_keys"])
           for r in jobs.key_quality_check(spark, sf001).collect()}
    assert got == want


def test_read_config_validation(spark, sf001):
    got = {r["config_id"]: r for r in jobs.read_config_validation(spark, sf001).collect()}
    opts = spark.read.parquet(f"{sf001}/read_options.parquet").distinct().collect()
    assert set(got) == {r["config_id"] for r in opts}
    for r in got.values():
        assert (r["reason"] is None) == r["valid"]
        if r["kind"] == "unsupported":
            assert not r["valid"]
        if r["valid"] and r["kind"] == "string":
            assert r["rows_per_second"] >= r["batch_size"] > 0 and r["partition_key"] is not None
        if r["valid"] and r["kind"] == "number":
            assert r["lowest"] is not None and r["highest"] is not None
        if r["kind"] != "number":
            assert r["lowest"] is None and r["highest"] is None


def test_config_numbered_counts(spark, sf001, duck):
    valid = [r for r in jobs.read_config_validation(spark, sf001).collect()
             if r["valid"] and r["kind"] == "number"]
    got = {(r["config_id"], r["bucket"]): (r["key_value"], r["n_rows"])
           for r in jobs.config_numbered_counts(spark, sf001).collect()}
    want = {}
    for c in valid:
        table = c["collection"]
        if c["partition_key"] not in column(duck, f"SELECT column_name FROM (DESCRIBE {table})"):
            continue
        vals = column(duck, f'SELECT "{c["partition_key"]}" FROM {table}')
        for v in range(c["lowest"], c["highest"] + 1):
            want[(c["config_id"], v - c["lowest"])] = (v, sum(1 for x in vals if x == str(v)))
    assert got == want


def test_config_driven_plans(spark, sf001, duck):
    valid = [r for r in jobs.read_config_validation(spark, sf001).collect()
             if r["valid"] and r["kind"] == "string"]
    got = {}
    for r in jobs.config_driven_plans(spark, sf001).collect():
        got.setdefault(r["config_id"], []).append((r["range_id"], r["lo"], r["hi"], r["n_rows"]))
    want = {}
    for c in valid:
        cols = column(duck, f"SELECT column_name FROM (DESCRIBE {c['collection']})")
        if c["partition_key"] not in cols:
            continue
        keys = column(duck, f'SELECT "{c["partition_key"]}" FROM {c["collection"]}')
        want[c["config_id"]] = brute.balanced(keys, tasks=c["rows_per_second"] // c["batch_size"])
    assert {k: sorted(v) for k, v in got.items()} == want


def test_ready_read_plans(spark, sf001, duck):
    """Stored plans are judged range by range over the keys; other configurations get new plans."""
    new = {}
    for r in jobs.config_driven_plans(spark, sf001).collect():
        new.setdefault(r["config_id"], []).append((None, r["range_id"], r["lo"], r["hi"], r["n_rows"]))
    contiguous = {r["plan_id"] for r in jobs.plan_structure_check(spark, sf001).collect() if r["contiguous"]}
    plans = {}
    for plan, coll, key, lo, hi in duck.execute(
            "SELECT DISTINCT plan_id, collection, key_field, min_key, max_key FROM range_plans").fetchall():
        plans.setdefault((coll, key), {}).setdefault(plan, []).append((lo, hi))
    want = {}
    for c in jobs.read_config_validation(spark, sf001).collect():
        if c["config_id"] not in new:
            continue
        keys = [k for k in column(duck, f'SELECT "{c["partition_key"]}" FROM {c["collection"]}') if k is not None]
        budget = max(1, len(keys) // (c["rows_per_second"] // c["batch_size"]))
        fitting = []
        for plan, ranges in plans.get((c["collection"], c["partition_key"]), {}).items():
            held = [[k for k in keys if k >= lo and (hi is None or k < hi)] for lo, hi in sorted(ranges, key=lambda x: x[0])]
            if plan in contiguous and all(len(h) <= budget or len(set(h)) == 1 for h in held):
                rows = [(plan, i, lo, hi, len(h)) for i, ((lo, hi), h) in enumerate(zip(sorted(ranges, key=lambda x: x[0]), held))]
                fitting.append((max(map(len, held)), -plan, rows))
        want[c["config_id"]] = min(fitting)[2] if fitting else sorted(new[c["config_id"]], key=lambda r: r[1])
    got = {}
    for r in jobs.ready_read_plans(spark, sf001).orderBy("range_id").collect():
        got.setdefault(r["config_id"], []).append(tuple(r)[1:])
    assert got == want


def test_best_fitting_plan(spark):
    sizes = spark.createDataFrame(
        [(1, 4, False), (1, 9, True), (2, 5, False), (2, 5, False), (3, 5, False), (4, 7, False), (5, 0, None), (5, 8, False)],
        "plan_id long, n_rows long, one_key boolean").selectExpr("*", "'c' as collection", "'k' as key_field")
    budgets = spark.createDataFrame([(10, "c", "k", 5), (11, "c", "k", 4), (12, "c", "k", 3), (13, "c", "other", 9)],
                                    "config_id long, collection string, key_field string, budget long")
    assert {tuple(r) for r in stored.best_fitting(sizes, budgets).collect()} == {(10, 3), (11, 1)}


def test_budget_search(spark, sf001, duck):
    plan = [tuple(r) for r in jobs.budget_search_ranges(spark, sf001).orderBy("range_id").collect()]
    keys = column(duck, "SELECT _id FROM collection_docs")
    t = plan[0][4]
    assert [p[:4] for p in plan] == brute.balanced(keys, target=t)
    assert len(plan) <= 20
    assert t == 1 or len(brute.balanced(keys, target=t - 1)) > 20


def test_approx_distinct(spark, sf001, duck):
    r = jobs.approx_distinct_keys(spark, sf001).first()
    ids, tenants = duck.execute("SELECT count(DISTINCT _id), count(DISTINCT pk) FROM collection_docs").fetchone()
    assert abs(r["est_ids"] - ids) <= 0.05 * ids
    assert abs(r["est_tenants"] - tenants) <= 0.05 * tenants


def test_approx_quantiles(spark, sf001, duck):
    keys = sorted(column(duck, "SELECT _id FROM collection_docs WHERE _id IS NOT NULL"))
    n = len(keys)
    got = [tuple(r) for r in jobs.approx_key_quantiles(spark, sf001).orderBy("i").collect()]
    assert [g[0] for g in got] == list(range(1, 20))
    present = set(keys)
    import bisect
    for (i, cut), nxt in zip(got, got[1:] + [None]):
        assert cut in present
        rank = bisect.bisect_left(keys, cut)
        ties = bisect.bisect_right(keys, cut) - rank
        assert abs(rank - i * n / 20) <= 0.01 * n + ties
        if nxt is not None:
            assert cut <= nxt[1]


def test_approx_heavy_keys(spark, sf001, duck):
    counts = dict(duck.execute("SELECT pk, count(*) FROM collection_docs WHERE pk IS NOT NULL GROUP BY pk").fetchall())
    n = sum(counts.values())
    got = {r["pk"]: r["est_rows"] for r in jobs.approx_heavy_keys(spark, sf001).collect()}
    for pk, c in counts.items():
        if c >= 0.05 * n:
            assert pk in got
        if c < 0.04 * n:
            assert pk not in got
    for pk, est in got.items():
        assert abs(est - counts[pk]) <= 0.1 * counts[pk]


def test_plan_compare(spark, sf001, duck):
    got = {(r["plan_id"], r["old_range_id"], r["new_range_id"]): r["n_rows"]
           for r in jobs.plan_compare(spark, sf001).collect()}
    keys = column(duck, "SELECT _id FROM collection_docs")
    fresh = brute.balanced(keys)
    plans = duck.execute("""SELECT DISTINCT plan_id, min_key, max_key FROM range_plans
                            WHERE collection = 'collection_docs' AND key_field = '_id'""").fetchall()
    by_plan = {}
    for pid, lo, hi in plans:
        by_plan.setdefault(pid, []).append((lo, hi))
    want = {}
    for pid, rs in by_plan.items():
        rs = sorted(rs, key=lambda r: (r[0], r[1] is None, r[1] or ""))
        for k in keys:
            new = next(i for i, lo, hi, _ in fresh if brute.in_range(k, lo, hi))
            olds = [i for i, (lo, hi) in enumerate(rs) if brute.in_range(k, lo, hi)] or [-1]
            for o in olds:
                want[(pid, o, new)] = want.get((pid, o, new), 0) + 1
    assert got == want


def _stitched_plans(duck):
    plans = duck.execute("""SELECT DISTINCT plan_id, min_key, max_key FROM range_plans
                            WHERE collection = 'collection_docs' AND key_field = '_id'""").fetchall()
    by_plan = {}
    for pid, lo, hi in plans:
        by_plan.setdefault(pid, []).append((lo, hi))
    out = {}
    for pid, rs in by_plan.items():
        rs = sorted(rs, key=lambda r: (r[0], r[1] is None, r[1] or ""))
        if any(a[1] is None or a[1] > b[0] for a, b in zip(rs, rs[1:])):
            continue
        los = [""] + [a[1] for a in rs[:-1]]
        his = [r[1] for r in rs[:-1]] + [None]
        out[pid] = list(zip(los, his))
    return out


def test_stored_plan_refresh(spark, sf001, duck):
    keys = column(duck, "SELECT _id FROM collection_docs")
    t = max(1, len(keys) // 20)
    want = {}
    for pid, rs in _stitched_plans(duck).items():
        pieces = [(lo, sum(1 for k in keys if brute.in_range(k, lo, hi)), 0) for lo, hi in rs]
        pieces = [(lo, c, c) for lo, c, _ in pieces]
        groups = brute.pack(pieces, t)
        los = [""] + [g[0] for g in groups[1:]]
        want[pid] = [(i, los[i], los[i + 1] if i + 1 < len(los) else None, g[1]) for i, g in enumerate(groups)]
    got = {}
    for r in jobs.stored_plan_refresh(spark, sf001).collect():
        got.setdefault(r["plan_id"], []).append((r["range_id"], r["lo"], r["hi"], r["n_rows"]))
    assert {k: sorted(v) for k, v in got.items()} == want


def test_plan_repair_split(spark, sf001, duck):
    keys = column(duck, "SELECT _id FROM collection_docs")
    t = max(1, len(keys) // 20)
    want = {}
    for pid, rs in _stitched_plans(duck).items():
        out = []
        for lo, hi in rs:
            inside = [k for k in keys if brute.in_range(k, lo, hi)]
            if len(inside) <= t:
                out.append((lo, hi, len(inside)))
                continue
            sub = brute.balanced(inside, target=t)
            for j, (_, slo, shi, n) in enumerate(sub):
                out.append((lo if j == 0 else slo, hi if shi is None else shi, n))
        want[pid] = [(i, *r) for i, r in enumerate(sorted(out, key=lambda r: r[0]))]
    got = {}
    for r in jobs.plan_repair_split(spark, sf001).collect():
        got.setdefault(r["plan_id"], []).append((r["range_id"], r["lo"], r["hi"], r["n_rows"]))
    assert {k: sorted(v) for k, v in got.items()} == want
    for pid, rs in want.items():
        assert all(a[2] == b[1] for a, b in zip(rs, rs[1:]))


def test_sampled_plan_bounds_on_exports(spark, sf001, duck):
    keys = column(duck, "SELECT _id FROM collection_docs WHERE _id IS NOT NULL")
    t = max(1, len(keys) // 20)
    plan = [tuple(r) for r in jobs.sampled_balanced_ranges(spark, sf001).orderBy("range_id").collect()]
    assert plan[0][1] == "" and plan[-1][2] is None
    assert all(a[2] == b[1] for a, b in zip(plan, plan[1:]))
    assert sum(r[3] for r in plan) == len(keys)
    for _, lo, hi, n in plan:
        inside = [k for k in keys if brute.in_range(k, lo, hi)]
        assert n == len(inside)
        if n > 2 * t:
            assert len(set(inside)) == 1
    hot = sum(1 for k in set(keys) if keys.count(k) > t)
    assert len(plan) <= 40 + hot


def test_range_partitioned_read_layout(spark, sf001, duck):
    got = jobs.range_partitioned_read(spark, sf001)
    ids = [tuple(r) for r in jobs.string_range_plan(spark, sf001).orderBy("range_id").collect()]
    rows = got.collect()
    assert got.rdd.getNumPartitions() == len(ids) + 1
    assert len(rows) == len(column(duck, "SELECT _id FROM collection_docs"))
    for r in rows:
        rid, lo, hi, _ = ids[r["range_id"]]
        assert brute.in_range(r["_id"], lo, hi)
        assert r["part_index"] == r["range_id"]
