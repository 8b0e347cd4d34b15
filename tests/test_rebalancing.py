"""Rebalancing plans keep the stations' limits, move all they can and take no detours."""

import numpy as np
import pytest

from ridemart import queries
from ridemart.plans.rebalancing import distances_km, nearest_first, without_detours


def saved_by_best_exchange(km_of, rows):
    """The most km that two of the moves (origin, target) save by exchanging their targets."""
    return max(km_of(a, b) + km_of(c, d) - km_of(a, d) - km_of(c, b) for a, b in rows for c, d in rows)


@pytest.mark.parametrize("bikes", [3, 5000])
def test_crowded_day_ends_without_detours(bikes):
    draw = np.random.default_rng(2)
    km = distances_km(draw.normal([41.9, -87.6], 0.1, (90, 2)), draw.normal([41.9, -87.6], 0.1, (70, 2)))
    spare, wanted = draw.integers(1, bikes, 90), draw.integers(1, bikes, 70)
    first = nearest_first(spare, wanted, km)
    plan = without_detours(first, km)
    assert plan.sum() == min(spare.sum(), wanted.sum()) and (plan >= 0).all()
    assert (plan.sum(axis=1) <= spare).all() and (plan.sum(axis=0) <= wanted).all()
    assert (plan * km).sum() < (first * km).sum()
    assert saved_by_best_exchange(lambda a, b: km[a, b], list(zip(*np.nonzero(plan), strict=True))) <= 0.001


def test_stations_at_one_place_and_days_without_a_counterpart():
    km = np.zeros((2, 3))
    moved = without_detours(nearest_first(np.array([2, 1]), np.array([1, 1, 5]), km), km)
    assert moved.sum() == 3
    assert nearest_first(np.array([4]), np.zeros(0, dtype=int), np.zeros((1, 0))).sum() == 0
