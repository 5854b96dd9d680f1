"""Event reports against DuckDB SQL and a brute-force search over made-up clicks."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tessera.plans import events as E

from .conftest import assert_same_rows, data_dir, duck_for, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_purchase_last_view_matches_sql(spark, which):
    d = data_dir(which)
    assert_same_rows(rows_of_spark(E.purchase_last_view(spark, d)),
                     rows_of_duck(duck_for(d), E.PURCHASE_LAST_VIEW_SQL), rel=1e-9)


def test_purchase_last_view_of_busy_users_with_ties_and_nulls(spark, tmp_dir):
    random.seed(5)
    start = dt.datetime(1969, 12, 31, 23, 50)
    rows = [(n, start + dt.timedelta(seconds=random.randrange(0, 1500, 5)) if random.random() > 0.05 else None,
             random.choice([1, 1, 1, 1, 2, None]), random.choice(["view", "purchase", "click", None]), None, None)
            for n in range(800)]
    rows += rows[:40]
    spark.createDataFrame(rows, "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, "
                          "value double, props string").write.parquet(f"{tmp_dir}/events.parquet")
    want = []
    for event_id, ts, user, kind, *_ in rows:
        if kind == "purchase":
            views = [(r[1], r[0]) for r in rows if r[3] == "view" and None not in (user, ts, r[1])
                     and r[2] == user and r[1] < ts]
            seen, view = max(views, default=(None, None))
            want.append((event_id, user, ts, view, seen, (ts - seen).total_seconds() if seen else None))
    got = [tuple(r) for r in E.purchase_last_view(spark, tmp_dir).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
