"""Factors, level shifts, seasons and neighbours of provinces, against plain versions and planted patterns.

All readings and areas are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from airshed.plans import areas_in_space, factors, series
from airshed.plans.series import best_cuts, decompose

PLACED = "station_code string, province_id long, date date, value double, region_id long"


def reads(df):
    """``df`` with a counter of the rows that are read from it."""
    read = df.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    return df.mapInPandas(count, df.schema), read


# Factors


def panel(spark, rows):
    return spark.createDataFrame(rows, "province_id long, region_id long, year int, avg_value double, burned_area double, nearby_burned_area double, factory_area double")


def dummy_fit(rows, area):
    """Least squares on the factors and a column per area and year."""
    areas, years = sorted({r[area] for r in rows}), sorted({r[2] for r in rows})
    x = np.array([[*r[4:7], *(float(r[area] == a) for a in areas), *(float(r[2] == y) for y in years)] for r in rows])
    y = np.array([r[3] for r in rows])
    beta, _, rank, _ = np.linalg.lstsq(x, y, rcond=None)
    error = np.sqrt(((y - x @ beta) ** 2).sum() / (len(rows) - rank) * np.diag(np.linalg.pinv(x.T @ x)))
    return beta[:3], error[:3]


def test_factor_panel_equals_least_squares_with_a_column_per_area(spark):
    rng = np.random.default_rng(3)
    plant = {p: rng.uniform(100, 5000) for p in range(12)}
    rows = [(p, p % 4, y, 40 + p + y % 7 + rng.normal(), rng.gamma(1, 300), rng.gamma(2, 900), plant[p]) for p in range(12) for y in range(2015, 2024) if (p + y) % 5]
    rows = [tuple(float(v) if isinstance(v, np.floating) else v for v in r) for r in rows]
    got = {(r.effects, r.factor): r for r in factors.factor_panel(panel(spark, rows)).collect()}
    for effects, area in (("region", 1), ("province", 0)):
        beta, error = dummy_fit(rows, area)
        for i, factor in enumerate(factors.FACTORS):
            found = got[effects, factor]
            assert found.n == len(rows)
            if (effects, factor) == ("province", "factory_area"):  # one figure per province tells nothing apart from its constant
                assert (found.coefficient, found.standard_error) == (None, None)
            else:
                assert found.coefficient == pytest.approx(beta[i], rel=1e-6) and found.standard_error == pytest.approx(error[i], rel=1e-6)


def test_factors_that_replace_each_other_have_no_coefficient(spark):
    rows = [(p, 1, y, float(p * y % 7), float(p * p + y % 5), 2.0 * (p * p + y % 5), float(p)) for p in range(6) for y in range(2015, 2020)]
    got = {(r.effects, r.factor): (r.coefficient is None, r.n) for r in factors.factor_panel(panel(spark, rows)).collect()}
    assert got["region", "burned_area"] == got["region", "nearby_burned_area"] == (True, 30)
    assert got["region", "factory_area"] == (False, 30)
    none = factors.factor_panel(panel(spark, rows).limit(0)).collect()
    assert len(none) == 6 and {(r.coefficient, r.standard_error, r.n) for r in none} == {(None, None, 0)}


# Level shifts


def all_cuts(n, shortest):
    for k in range(n // shortest):
        for cuts in itertools.combinations(range(shortest, n - shortest + 1), k):
            if all(b - a >= shortest for a, b in itertools.pairwise([0, *cuts, n])):
                yield cuts


def test_best_cuts_equal_a_search_over_all_cuts():
    rng = np.random.default_rng(0)
    for n, penalty in itertools.product((6, 13, 20), (0.0, 0.5, 3.0)):
        x = np.round(rng.normal(size=n) + 2 * (np.arange(n) > n // 2), 1)
        cost = {c: sum(((s - s.mean()) ** 2).sum() for s in np.split(x, c)) + penalty * len(c) for c in all_cuts(n, 4)}
        expected = min((c for c in cost if cost[c] <= min(cost.values()) + 1e-9), key=lambda c: (len(c), c))
        assert best_cuts(x, 4, penalty) == expected
    assert best_cuts(np.zeros(30), 6, 0.0) == ()


@pytest.mark.parametrize("factor", [1.5, 1.0])
def test_a_planted_jump_is_found_and_noise_gives_none(spark, factor):
    rng = np.random.default_rng(8)
    rows = []
    for month in range(36):
        haze = 40 + 20 * math.sin(month)
        for s in range(8):
            jump = factor if s == 2 and month >= 20 else 1.0
            rows.append((f"{s}t", 1, dt.date(2020 + month // 12, month % 12 + 1, 5), float(haze * (s + 1) * jump * rng.uniform(0.97, 1.03)), 1))
    rows += [("alone", 1, dt.date(2020, 1, 1), 5.0, 2), ("zero", 1, dt.date(2020, 1, 1), 0.0, 1), ("nowhere", None, dt.date(2020, 1, 1), 5.0, None)]
    got = {r.station_code: r for r in series.level_shifts(series.station_ratios(spark.createDataFrame(rows, PLACED))).collect()}
    if factor == 1:
        assert not got
    else:
        # The jump also lowers the other stations against their region, by a seventh of its size.
        assert got["2t"].shift_month == dt.date(2021, 9, 1)
        assert got["2t"].ratio_after / got["2t"].ratio_before == pytest.approx(1.5, rel=0.05)
        assert all(r.ratio_after < r.ratio_before for station, r in got.items() if station != "2t")


def plain_ratios(rows):
    """What each station's month is against the other stations of its region, with dictionaries."""
    days, usual, relative = defaultdict(list), defaultdict(list), {}
    for station, _, date, value, region in rows:
        if None not in (station, value, region):
            days[region, station, date and date.replace(day=1)].append(value)
    for (_, station, _), values in days.items():
        usual[station].append(np.mean(values))
    for (region, station, month), values in days.items():
        if month and np.mean(usual[station]) > 0:
            relative[region, station, month] = np.mean(values) / np.mean(usual[station])
    found = []
    for (region, station, month), r in relative.items():
        others = [o for (place, s, m), o in relative.items() if (place, m) == (region, month) and s != station]
        if others and r > 0 and sum(others) > 0:
            found.append((station, month, round(math.log(r / np.mean(others)), 9)))
    return sorted(found)


def test_ratios_read_the_readings_once_and_keep_odd_rows_apart(spark):
    rows = [(s, 1, dt.date(2024, m, d), float(m + d * n), 1 + n // 3) for n, s in enumerate("abcdef") for m in (1, 2, 3) for d in (1, 2)]
    # A repeated row, a station in two regions, one without a positive mean, one alone, and rows without code, date, value or region.
    rows += [rows[0], ("a", 1, dt.date(2024, 1, 9), 7.0, 2), ("zero", 1, dt.date(2024, 1, 1), 0.0, 1), ("below", 1, dt.date(2024, 1, 1), -2.0, 1), ("alone", 1, dt.date(2024, 1, 1), 3.0, 3)]
    rows += [(None, 1, dt.date(2024, 1, 1), 90.0, 1), ("b", 1, None, 70.0, 1), ("c", 1, None, 50.0, 1), ("b", 1, dt.date(2024, 1, 3), None, 1), ("b", None, dt.date(2024, 1, 3), 60.0, None)]
    placed, read = reads(spark.createDataFrame(rows, PLACED))
    got = series.station_ratios(placed).collect()
    assert sorted((r.station_code, r.month, round(r.x, 9)) for r in got) == plain_ratios(rows)
    assert read.value == len(rows)
    assert series.station_ratios(spark.createDataFrame([], PLACED)).collect() == []


# Seasons


def test_a_planted_season_and_trend_are_recovered():
    months = np.arange(96)
    season = 15 * np.cos(months * np.pi / 6)
    trend, found = decompose(30 + 0.2 * months + season)
    assert np.abs(found - season).max() < 0.2 and np.abs(trend - 30 - 0.2 * months).max() < 0.2
    rng = np.random.default_rng(1)
    for n in (24, 29, 61):
        y = rng.normal(size=n)
        first, second = decompose(y), decompose(y + 100)
        assert np.allclose(first[0] + 100, second[0]) and np.allclose(first[1], second[1])


def test_seasonal_components_fill_gaps_and_add_up(spark):
    rows = [(1, 2020 + m // 12, m % 12 + 1, float(m)) for m in range(30) if m not in (7, 8)] + [(2, 2020, m + 1, 1.0) for m in range(12)] + [(None, 2020, 1, 1.0), (1, 2019, 12, None)]
    got = series.seasonal_components(spark.createDataFrame(rows, "province_id long, year int, month int, avg_value double")).orderBy("month").collect()
    assert [(r.province_id, r.month, r.is_filled) for r in got] == [(1, dt.date(2020 + m // 12, m % 12 + 1, 1), m in (7, 8)) for m in range(30)]
    assert all(abs(r.value - m) < 1e-9 and abs(r.trend + r.season + r.remainder - r.value) < 1e-9 for m, r in enumerate(got))
    assert all(abs(r.season) < 1e-6 and abs(r.trend - r.value) < 1e-6 for r in got)  # a straight line is all trend


# Neighbours


def test_a_cluster_of_fires_is_hot_and_equal_years_say_nothing(spark):
    grid = [(10 * i + j, 10.0 + i, 100.0 + j) for i in range(5) for j in range(5)]
    fires = [(p, 2020, 100.0 if p in (0, 1, 2, 10, 11, 20) else 1.0 + p % 3) for p, _, _ in grid] + [(p, 2021, 5.0) for p, _, _ in grid] + [(p, 2022, float(p)) for p in range(5)] + [(99, 2020, 1.0), (0, 2023, None)]
    burned = spark.createDataFrame(fires, "province_id long, year int, burned_area double")
    centres = spark.createDataFrame(grid, "province_id long, lat double, long double")
    got = {(r.province_id, r.year): r for r in areas_in_space.hot_spots(burned, centres).collect()}
    assert {y: {r.z for (_, year), r in got.items() if year == y} for y in (2021, 2022)} == {2021: {None}, 2022: {None}}
    assert got[0, 2020].spot == got[1, 2020].spot == "hot" and got[44, 2020].spot != "hot"
    x = np.array([f[2] for f in fires[:25]])
    near = [x[[p for _, p in sorted((math.dist((0, 0), ((a - 10) * 1.0, (o - 100) * math.cos(math.radians(10)))), n) for n, (_, a, o) in enumerate(grid))[:6]]].sum()]
    assert got[0, 2020].z == pytest.approx((near[0] - 6 * x.mean()) / (x.std() * math.sqrt(6 * 19 / 24)))
    assert len(got) == 25 + 25 + 5


def test_effects_of_measures_by_hand(spark):
    means = {(1, 2020): 10, (1, 2021): 20, (2, 2020): 10, (2, 2021): 13, (3, 2020): 5, (3, 2021): 6, (4, 2020): 1, (4, 2021): 9}
    rows = [("s", p, dt.date(y, 3, 1), float(v), 1 if p < 4 else 2) for (p, y), v in means.items()] + [("s", 1, dt.date(2021, 4, 1), 50.0, 1)]
    got = {tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in areas_in_space.measure_effects(spark.createDataFrame(rows, PLACED)).collect()}
    assert got == {(1, 2021, 1, 10.0, 2.0, 8.0, 0.333333), (2, 2021, 1, 3.0, 5.5, -2.5, 1.0), (3, 2021, 1, 1.0, 6.5, -5.5, 0.666667)}


def plain_effects(rows):
    """Each province's yearly change beyond the rest of its region, with dictionaries."""
    values = defaultdict(list)
    for _, province, date, value, region in rows:
        if None not in (province, date, value, region):
            values[region, province, date.year, date.month].append(value)
    means = {key: np.mean(found) for key, found in values.items()}
    changes = [(r, p, y, m, now - then) for (r, p, y, m), now in means.items() for (_, q, z, n), then in means.items() if (p, y, m) == (q, z + 1, n)]
    by_year = defaultdict(list)
    for i, (region, province, year, month, change) in enumerate(changes):
        others = [c[4] for j, c in enumerate(changes) if j != i and (c[0], c[2], c[3]) == (region, year, month)]
        if others:
            by_year[province, year].append((change, np.mean(others)))
    return {key: (len(found), *(pytest.approx(float(v)) for v in np.mean(found, axis=0))) for key, found in by_year.items()}


def test_effects_read_the_readings_once_and_keep_odd_rows(spark):
    rng = np.random.default_rng(4)
    rows = [("s", p, dt.date(y, m, d), float(rng.uniform(5, 90)), 1 + p // 4) for p in range(1, 7) for y in (2019, 2020, 2021, 2023) for m in (1, 2, 12) for d in (1, 8) if (p + y + m) % 5]
    # A repeated row, a province in two regions, one alone in its region, and rows without province, date, value or region.
    rows += [rows[0]] + [("s", 1, dt.date(y, 1, 5), float(y % 100), 2) for y in (2020, 2021)] + [("s", 9, dt.date(y, 1, 5), 4.0, 3) for y in (2020, 2021)]
    rows += [("s", None, dt.date(2020, 1, 1), 5.0, 1), ("s", None, dt.date(2021, 1, 1), 5.0, 1), ("s", 1, None, 50.0, 1), ("s", 2, None, 60.0, 1), ("s", 2, dt.date(2022, 1, 1), None, 1), ("s", 3, dt.date(2022, 1, 1), 8.0, None)]
    placed, read = reads(spark.createDataFrame(rows, PLACED))
    got = areas_in_space.measure_effects(placed).collect()
    assert len(got) > 8 and {(r.province_id, r.year): (r.month_count, r.own_change, r.region_change) for r in got} == plain_effects(rows)
    assert read.value == len(rows)
    assert areas_in_space.measure_effects(spark.createDataFrame([], PLACED)).collect() == []


def test_haze_that_drifts_in_after_two_days(spark):
    rng = np.random.default_rng(6)
    haze = rng.uniform(10, 90, 80)
    rows = [(p, dt.date(2024, 1, 1) + dt.timedelta(days=d), float(haze[d - 2 * (p == 2)])) for p in (1, 2) for d in range(2, 80)]
    rows += [(3, dt.date(2024, 1, 1) + dt.timedelta(days=d), 7.0) for d in range(80)]
    got = areas_in_space.haze_lead_lag(spark.createDataFrame(rows, "province_id long, date date, avg_value double")).collect()
    found = {(r.source_province_id, r.target_province_id): r for r in got}
    assert found.keys() == {(1, 2), (2, 1)}
    assert (found[1, 2].lag_days, found[1, 2].day_count) == (2, 75) and found[1, 2].correlation == pytest.approx(1)
    assert found[2, 1].correlation < 0.5


def plain_lead_lag(rows, longest_lag, fewest_days):
    """The best lag of each pair of provinces, by comparing all changes with all others."""
    known = [r for r in rows if None not in r]
    changes = [(p, day, value - before) for p, day, value in known for q, earlier, before in known if p == q and (day - earlier).days == 1]
    pairs = defaultdict(list)
    for (source, since, x), (target, day, y) in itertools.product(changes, changes):
        if source != target and 0 <= (day - since).days <= longest_lag:
            pairs[source, target, (day - since).days].append((x, y))
    best = {}
    for (source, target, lag), both in sorted(pairs.items()):
        x, y = np.array(both).T
        if len(both) >= fewest_days and np.ptp(x) > 0 and np.ptp(y) > 0:
            found = float(np.corrcoef(x, y)[0, 1])
            if (source, target) not in best or found > best[source, target][1] + 1e-6:
                best[source, target] = (lag, found, len(both))
    return {pair: (lag, pytest.approx(found), n) for pair, (lag, found, n) in best.items()}


def test_lead_lag_reads_the_days_once_and_keeps_odd_rows(spark):
    rng = np.random.default_rng(11)
    start = dt.date(2024, 2, 20)
    rows = [(p, start + dt.timedelta(days=d), float(rng.uniform(5, 90))) for p in (1, 2, 3) for d in range(24) if (p + d) % 7]
    # A repeated row, a second value of a day, a province that never varies, and rows without province, date or value.
    rows += [rows[3], (1, rows[3][1], 44.0)] + [(4, start + dt.timedelta(days=d), 7.0) for d in range(24)]
    rows += [(None, start, 5.0), (None, start + dt.timedelta(days=1), 9.0), (2, None, 5.0), (3, None, 8.0), (2, rows[0][1] + dt.timedelta(days=40), None)]
    daily, read = reads(spark.createDataFrame(rows, "province_id long, date date, avg_value double"))
    got = areas_in_space.haze_lead_lag(daily, 3, 5).collect()
    assert {(r.source_province_id, r.target_province_id): (r.lag_days, r.correlation, r.day_count) for r in got} == plain_lead_lag(rows, 3, 5)
    assert len(got) == 6 and read.value == len(rows)


def test_panel_sums_the_readings_once(spark):
    summed = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def mean(year):
        summed.add(1)
        return float(year % 7)

    rows = [(p, y, p * 10 + y % 5, p) for p in (1, 2, 3) for y in range(2019, 2025)]
    side = spark.createDataFrame(rows, "province_id long, year int, burned_area long, factory_area long").withColumn("avg_value", mean("year"))
    provinces = spark.createDataFrame([(1, 1), (2, 1), (3, 2)], "province_id long, region_id long")
    assert factors.factor_panel(factors.panel_observations(side, provinces)).where("n = 18").count() == 6
    assert summed.value == len(rows)
