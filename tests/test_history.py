"""Document states over time, for versions in several blocks and with equal times."""

import random

from keyranges.operators import history


def test_periods_equal_the_state_at_every_time(spark, monkeypatch):
    monkeypatch.setattr(history, "VERSIONS_PER_BLOCK", 4)
    rng = random.Random(2)
    rows = [(str(k), v, rng.randrange(12)) for k in range(40) for v in rng.sample(range(30), rng.randrange(1, 20))]
    got = history.document_history(spark.createDataFrame(rows + rows[:50], "_id string, _version long, _ts int")).collect()
    want = {(k, t): max((r for r in rows if r[0] == k and r[2] <= t), key=lambda r: r[1], default=None)
            for k in {r[0] for r in rows} for t in range(12)}
    for (k, t), state in want.items():
        held = [tuple(r)[:3] for r in got if r._id == k and r.valid_from <= t and (r.valid_to is None or t < r.valid_to)]
        assert held == ([] if state is None else [state])
    assert len({(r._id, r._version) for r in got}) == len(got)
