"""Sketch estimates against the exact figures they stand for."""

from collections import defaultdict

import pytest

from compare import data_dir, duck_connection
from tavola.plans import statement
from tavola.plans.estimates import sketches


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def scale(request):
    source = data_dir(request.param)
    return source, duck_connection(source)


def test_daily_customers_are_within_five_percent(spark, scale):
    source, con = scale
    exact = dict(con.execute(statement("tavola.plans.estimates", "daily_customers_exact")).fetchall())
    estimated = {r.day: r.customers for r in sketches.approx_daily_customers_job(spark, source).collect()}
    assert estimated.keys() == exact.keys()
    assert all(abs(estimated[day] - exact[day]) <= 0.05 * exact[day] for day in exact)


def test_wait_quantiles_have_the_right_rank(spark, scale):
    source, con = scale
    waits = defaultdict(list)
    for runner_id, wait, _, _ in con.execute(statement("tavola.plans.estimates", "pickup_minutes_ranks")).fetchall():
        waits[runner_id].append(wait)
    rows = sketches.approx_pickup_minutes_quantiles_job(spark, source).collect()
    assert {r.runner_id: r.orders for r in rows} == {runner: len(found) for runner, found in waits.items()}
    for row in rows:
        found = waits[row.runner_id]
        for quantile, value in ((0.5, row.p50), (0.9, row.p90)):
            below, up_to = sum(w < value for w in found), sum(w <= value for w in found)
            assert value in found and below - 1 <= quantile * len(found) <= up_to + 1
