"""Property: merging ordered batches equals merging everything, and a replay changes nothing."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from forgewatch.operators.landing import CONTRIBUTOR_COLUMNS, ORDER_COL, merge_latest_non_null
from forgewatch.sources.schemas import SCHEMAS

T = dt.datetime(2024, 1, 1)

# Made-up profile fetches: a few accounts, values that may be null, distinct fetch times.
fetch = st.tuples(st.sampled_from(["c1", "c2", "c3"]),
                  st.one_of(st.none(), st.sampled_from(["a@x.io", "b@x.io"])),
                  st.one_of(st.none(), st.sampled_from(["ACME", "@acme", "Initech"])))


def _frame(spark, rows):
    full = [(cid, None, None, "login", email, None, None, company, "User", T, T + dt.timedelta(minutes=i))
            for i, (cid, email, company) in rows]
    return spark.createDataFrame(full, SCHEMAS["contributors"])


def _merge(df):
    return merge_latest_non_null(df, ["cntrb_id"], CONTRIBUTOR_COLUMNS).select("cntrb_id", *CONTRIBUTOR_COLUMNS,
                                                                               ORDER_COL)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(fetch, min_size=1, max_size=12), st.integers(min_value=0, max_value=12))
def test_ordered_batches_and_replay_agree(spark, fetches, cut):
    rows = list(enumerate(fetches))
    cut = min(cut, len(rows))
    whole = _rows(_merge(_frame(spark, rows)))
    first = _merge(_frame(spark, rows[:cut])) if cut else None
    rest = _frame(spark, rows[cut:])
    stepwise = _merge(first.unionByName(rest)) if first is not None else _merge(rest)
    assert _rows(stepwise) == whole
    assert _rows(_merge(stepwise.unionByName(rest))) == whole
