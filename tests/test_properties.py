"""Randomised checks against brute-force models written here in plain Python."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kvtally.operators import writes

WRITES = ("write_id bigint, table_name string, num_key bigint, num_val bigint, "
          "written_at timestamp, arrived_at timestamp")
NAMES = ["big_numbers1", " NUM_ARR1", "num_arr2 ", "Num_Arr2", "num_arr3", "tmp_numbers"]
KNOWN = {"big_numbers1": 0, "num_arr1": 1, "num_arr2": 2}

write_rows = st.lists(
    st.tuples(st.integers(1, 40), st.sampled_from(NAMES), st.one_of(st.none(), st.integers(0, 5)),
              st.one_of(st.none(), st.integers(-3, 300)), st.integers(0, 6)),
    min_size=0, max_size=40)

SLOW = settings(max_examples=15, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])


def _log(rows):
    # A write_id always carries the same row, as replays do.
    first = {}
    for wid, name, key, val, minute in rows:
        first.setdefault(wid, (wid, name, key, val, minute))
    out = []
    for wid, name, key, val, minute in rows:
        w = first[wid]
        t = dt.datetime(2026, 3, 1, 0, w[4])
        out.append((w[0], w[1], w[2], w[3], t, t + dt.timedelta(minutes=wid % 7)))
    return out


def _model(log, current):
    best = {}
    for wid, name, key, val, at, _ in log:
        tid = KNOWN.get(name.strip().lower())
        if key is None or tid is None:
            continue
        rank = (at, wid)
        if (tid, key) not in best or rank > best[(tid, key)][0]:
            best[(tid, key)] = (rank, val)
    merged = {(t, k): v for t, k, v in current}
    merged.update({k: v for k, (_, v) in best.items()})
    return sorted((t, k, -1 if v is None else v) for (t, k), v in merged.items())


@SLOW
@given(rows=write_rows, current=st.lists(
    st.tuples(st.integers(0, 2), st.integers(0, 8), st.one_of(st.none(), st.integers(0, 20))),
    max_size=12, unique_by=lambda r: (r[0], r[1])))
def test_upsert_matches_a_brute_force_merge(spark, rows, current):
    log = _log(rows)
    catalog = spark.createDataFrame([(v, k) for k, v in KNOWN.items()],
                                    "table_id int, table_name string")
    log_df = spark.createDataFrame(log, WRITES)
    cur_df = spark.createDataFrame(current, "table_id int, num_key bigint, num_val bigint")
    got = writes.upsert_writes(cur_df, log_df, catalog).collect()
    assert sorted((r.table_id, r.num_key, -1 if r.num_val is None else r.num_val)
                  for r in got) == _model(log, current)
