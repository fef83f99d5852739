"""Properties on random readings logs: brute-force agreement, partition independence, idempotence."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from headwater.operators import averages, history
from headwater.sources.tables import DAM_READINGS

AS_OF = dt.date(2024, 11, 20)
DAYS = [AS_OF + dt.timedelta(days=d) for d in (-7300, -7299, -1825, -1824, -365, -364, -1, 0, 3)]

measure = st.one_of(st.none(), st.integers(min_value=-500, max_value=5000).map(lambda v: Decimal(v) / 10))
write = st.tuples(
    st.sampled_from(["007", "0007", "A", "b "]),     # ids differ only in padding and case
    st.sampled_from(DAYS),
    measure, measure, measure, measure,
    st.integers(min_value=1, max_value=4),            # snapshot
    st.integers(min_value=0, max_value=30),           # position
)


def _log(spark, writes, partitions):
    unique = {}
    for w in writes:                                   # one write per (snapshot, position), as in the log
        unique.setdefault((w[6], w[7]), w)
    rows = [(*w, dt.datetime(2024, 11, 21)) for w in unique.values()]
    rows += rows[: len(rows) // 3]                     # exact replays
    return spark.createDataFrame(rows, DAM_READINGS).repartition(partitions), list(unique.values())


def _brute_history(writes):
    best = {}
    for w in writes:
        key = (w[0], w[1])
        if key not in best or (w[6], w[7]) > (best[key][6], best[key][7]):
            best[key] = w
    return {k: v[2:6] for k, v in best.items()}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(writes=st.lists(write, min_size=1, max_size=60), partitions=st.integers(min_value=1, max_value=5))
def test_last_write_and_averages_match_brute_force(spark, writes, partitions):
    log, unique = _log(spark, writes, partitions)
    want = _brute_history(unique)
    got = {(r["dam_id"], r["date"]): (r["storage_volume"], r["percentage_full"], r["storage_inflow"], r["storage_release"])
           for r in history.last_write_per_key(log).collect()}
    assert got == {k: tuple(None if v is None else v.quantize(Decimal("0.001")) for v in vals) for k, vals in want.items()}

    result = {r["dam_id"]: r for r in averages.dam_trailing_averages(log, None, AS_OF).collect()}
    assert set(result) == {k[0] for k in want}
    for dam in result:
        for horizon, days in (("12_months", 365), ("5_years", 1825), ("20_years", 7300)):
            inside = [vals[0] for (d, day), vals in want.items()
                      if d == dam and day >= AS_OF - dt.timedelta(days=days) and vals[0] is not None]
            expected = float(sum(inside)) / len(inside) if inside else None
            value = result[dam][f"avg_storage_volume_{horizon}"]
            assert (value is None and expected is None) or abs(value - expected) < 1e-9


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(writes=st.lists(write, min_size=1, max_size=40))
def test_resolving_twice_changes_nothing(spark, writes):
    log, _ = _log(spark, writes, 3)
    once = history.last_write_per_key(log, carry=["snapshot_id", "position", "loaded_at"])
    twice = history.last_write_per_key(once.unionByName(log.select(*once.columns)), carry=["snapshot_id", "position", "loaded_at"])
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
