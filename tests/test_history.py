"""Places of stations over time, near province names, the cube of totals and daily summaries.

All stations, answers and readings are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from airshed.jobs import history
from airshed.operators.near_texts import near_texts
from airshed.plans import cube, places, stations, summaries
from airshed.plans.reports import monthly_trend_by_province, station_monthly_trend, yearly_trend_by_region
from compare import differences
from rawdata import answer, body, write_folder

T0 = dt.datetime(2024, 3, 2, 23, 30, tzinfo=dt.timezone.utc)
DAY = dt.timedelta(days=1)
BANGKOK, RAYONG, NOWHERE = "Ward A, District A, Bangkok", "Ward B, District B, Rayong Province", "Ward C, District C, Nowhere"
PLACED = "station_code string, province_id long, date date, value double, region_id long"


def march(n: int) -> dt.date:
    return dt.date(2024, 3, n)


def test_a_moved_station_keeps_its_past(spark, scratch):
    def move(number, station, days, area):
        return answer(number, station, T0 + days * DAY, body(station, area, "09-09-2030", "1"))

    data = write_folder(
        scratch,
        stored_readings=[(march(d), s, 1.0) for d in (1, 2, 3, 5, 9) for s in ("01t", "02t", "03t", "04t")],
        stored_stations=[("01t", "a", "a", 1.0, 1.0, 2), ("02t", "a", "a", 1.0, 1.0, None), ("04t", "a", "a", 1.0, 1.0, 9)],
        answers=[
            move(1, "01t", 0, RAYONG),
            move(2, "01t", 1, BANGKOK),
            answer(3, "01t", T0 + DAY - dt.timedelta(hours=3), body("01t", RAYONG, "09-09-2030", "1")),  # earlier on the day of the move
            move(4, "01t", 2, NOWHERE),
            move(5, "01t", 6, RAYONG),
            move(6, "02t", 3, BANGKOK),
            move(7, "02t", 3, RAYONG),  # the larger id wins a tie
        ],
    )
    got = {(r.station_code, r.date): (r.province_id, r.region_id) for r in history.readings_as_of(spark, data).where("date < '2030-01-01'").collect()}
    assert [got["01t", march(d)] for d in (1, 2, 3, 5, 9)] == [(2, 2), (2, 2), (1, 1), (1, 1), (2, 2)]
    assert {got["02t", march(d)] for d in (1, 9)} == {(2, 2)}
    assert {got["03t", march(d)] for d in (1, 9)} == {(None, None)}
    assert {got["04t", march(d)] for d in (1, 9)} == {(9, None)}
    assert not differences(history.readings_as_of(spark, data), data, history.READINGS_AS_OF_SQL)


def test_intervals_have_no_gap_and_survive_a_rerun(spark, scratch):
    from airshed.jobs.inputs import Inputs

    data = write_folder(scratch, answers=[answer(n, "01t", T0 + n * DAY, body("01t", (BANGKOK, RAYONG)[n // 3 % 2], "", "1")) for n in range(9)])
    i = Inputs(spark, data)
    runs = [sorted(map(tuple, places.station_places(i.parsed_payloads, i.province_rows, i.stored_stations).collect()), key=str) for _ in range(2)]
    assert runs[0] == runs[1]
    assert set(runs[0]) == {("01t", 1, None, march(4)), ("01t", 2, march(5), march(7)), ("01t", 1, march(8), None)}


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = list(itertools.accumulate(range(len(b)), lambda left, j: min(left + 1, row[j + 1] + 1, row[j] + (x != b[j])), initial=i))
    return row[-1]


@pytest.mark.parametrize("max_edits", [1, 2])
def test_near_texts_equal_a_comparison_of_all_pairs(spark, max_edits):
    draw = random.Random(4)
    words = ["", "é", "x" * 4000] + ["".join(draw.choice("abé") for _ in range(draw.randint(1, 7))) for _ in range(90)]
    left, right = words[::2] + ["x" * 3999], words[1::2] + ["", "x" * 4001]
    got = near_texts(spark.createDataFrame([(w,) for w in [*left, None]], "a string"), spark.createDataFrame([(w,) for w in [*right, None]], "b string"), "a", "b", max_edits)
    expected = {(a, b, edits(a, b)) for a in left for b in right if abs(len(a) - len(b)) <= max_edits and (len(a) < 100 and edits(a, b) <= max_edits)}
    expected |= {(a, b, abs(len(a) - len(b))) for a in left for b in right if len(a) > 100 and 0 <= abs(len(a) - len(b)) <= max_edits}
    rows = got.collect()
    assert set(map(tuple, rows)) == expected and len(rows) == len(expected)


def test_suggestions_for_misspelt_provinces(spark):
    unmatched = spark.createDataFrame([("bangkok", 2), (" Rayng ", 1), ("Nan1", 1), ("Atlantis", 4)], "province_text string, station_count long")
    provinces = spark.createDataFrame([(1, "Bangkok"), (7, "Bangkok"), (2, "Rayong "), (3, "Nan"), (4, "Nang"), (5, None)], "province_id long, province_name string")
    got = {tuple(r) for r in stations.suggest_names(unmatched, provinces).collect()}
    assert got == {
        ("bangkok", "Bangkok", 1, 0, 2), (" Rayng ", "Rayong ", 2, 1, 1), ("Nan1", "Nan", 3, 1, 1), ("Nan1", "Nang", 4, 1, 1), ("Atlantis", None, None, None, 4)
    }


def made_up_readings(spark):
    draw = random.Random(1)
    homes = {f"{n:02}t": draw.choice([(1, 1), (2, 1), (3, 2), (4, None), (None, None)]) for n in range(12)}
    days = [dt.date(2023, 12, 1) + n * DAY for n in range(70)]
    rows = [(s, p, day, draw.choice([None, round(draw.random() * 90, 1)]), r) for s, (p, r) in homes.items() for day in days if draw.random() < 0.6]
    return spark.createDataFrame(rows + [("99t", 5, days[0], None, 3)], PLACED).persist()


def test_cube_levels_equal_the_single_reports(spark):
    placed = made_up_readings(spark)
    whole = cube.reading_cube(placed).persist()

    def same(level, period, report):
        shown = whole.where((F.col("area_level") == level) & (F.col("period_level") == period)).select(*report.columns)
        expected = {tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in report.collect()}
        assert {tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in shown.collect()} == expected

    same("province", "month", monthly_trend_by_province(placed.where("province_id IS NOT NULL")).unionByName(monthly_trend_by_province(placed.where("province_id IS NULL"))))
    same("region", "year", yearly_trend_by_region(placed))
    same("station", "month", station_monthly_trend(placed))
    top = whole.where("area_level = 'country' AND period_level = 'all'").collect()
    assert [(r.reading_count, r.region_id, r.year) for r in top] == [(placed.where("value IS NOT NULL").count(), None, None)]
    empty = whole.where("region_id = 3 AND area_level = 'region' AND period_level = 'all'").first()
    assert (empty.reading_count, empty.station_count, empty.avg_value) == (0, 0, None)
    assert cube.reading_cube(placed.limit(0)).count() == 0


def test_spans_come_from_daily_summaries_within_their_errors(spark):
    draw = random.Random(2)
    rows = [(f"{draw.randrange(3000)}t", 1, march(1) + draw.randrange(40) * DAY, float(draw.randrange(500)), draw.choice([1, None])) for _ in range(20_000)]
    daily = summaries.daily_summaries(spark.createDataFrame(rows, PLACED)).persist()

    def check(found, inside):
        values = sorted(v for s, _, d, v, r in rows if r == found.region_id and inside(d))
        seen = {s for s, _, d, v, r in rows if r == found.region_id and inside(d)}
        assert found.reading_count == len(values)
        assert abs(found.station_count - len(seen)) <= (0.05 * len(seen) if len(seen) > 100 else 0)
        for name, q in summaries.QUANTILES.items():
            low, high = (sum(v < found[name] for v in values) + 1, sum(v <= found[name] for v in values))
            assert low - 0.02 * len(values) <= -(-q * len(values) // 1) <= high + 0.02 * len(values) and low <= high

    spans = summaries.trailing_spans(daily, 30).collect()
    assert len(spans) == 80
    for row in spans[::7]:
        check(row, lambda d: row.date - 30 * DAY < d <= row.date)
    for row in summaries.period_totals(daily, F.year("date").alias("year")).collect():
        check(row, lambda d: d.year == row.year)
