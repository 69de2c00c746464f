"""The daily warehouse refresh and its individual load steps.

``refresh_warehouse`` is the whole daily run: land and parse the station
answers, quarantine what cannot be read, upsert the dimensions (provinces
before stations are resolved), replace the area facts, merge readings and
publish the reporting views. Each step writes one table through the
snapshot warehouse, so readers never see a half-written table, and each
step is idempotent, so a run that stopped anywhere ends, when started
again, exactly as one uninterrupted run would.

The functions named after single steps (``load_regions``,
``refresh_readings`` ...) run that step against a fresh warehouse folder
under the session's checkpoint folder and return the written table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import cache, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.jobs.base_sql import BASE_SQL, integer_sql
from airshed.jobs.inputs import Inputs
from airshed.jobs.views import VIEW_NAMES, publish_warehouse_views
from airshed.operators.keys import require_unique_keys
from airshed.plans import areas, marts, readings, sheets, stations
from airshed.session import new_scratch_path, scratch_root
from airshed.sources.payloads import ACCEPTED, accepted_readings, rejected_payloads
from airshed.storage.warehouse import Warehouse

# Columns of the parsed landing table: everything but the raw body.
PARSED_COLUMNS = [
    "fetch_id",
    "requested_id",
    "fetched_at",
    "landed_at",
    "http_status",
    "error",
    "outcome",
    "station_code",
    "date",
    "value",
    "area",
    "lat_text",
    "long_text",
]


class RefreshInterrupted(RuntimeError):
    """Raised when a run is asked to stop after a given step."""


def _dimension_sources(i: Inputs) -> dict[str, tuple[DataFrame, str]]:
    return {
        "regions": (i.region_rows, "region_id"),
        "provinces": (i.province_rows, "province_id"),
        "factory_types": (i.factory_type_rows, "factory_type_id"),
        "levels": (i.levels, "level"),
    }


def refresh_warehouse(
    spark: SparkSession,
    data_dir: str,
    root: str,
    run_id: str,
    stop_after: str | None = None,
) -> Warehouse:
    """Run the daily refresh of the warehouse at ``root`` from the raw tables in ``data_dir``.

    ``run_id`` names the run; starting again with the same id skips the
    steps that already committed. ``stop_after`` names a step after which
    the run raises ``RefreshInterrupted`` (used to exercise restarts).
    """
    i = Inputs(spark, data_dir)
    wh = Warehouse(spark, root)
    dims = _dimension_sources(i)
    # Every dimension source is checked before any table changes.
    for name, (df, key) in dims.items():
        require_unique_keys(df, [key], f"{name} source")

    def step(name: str, action: Callable[[], object]) -> None:
        if not wh.done_in_run(name, run_id):
            action()
        if stop_after == name:
            raise RefreshInterrupted(f"stopped after step {name}")

    # Land: parse every answer once; later steps read this table, not the bodies.
    step("parsed_payloads", lambda: wh.replace("parsed_payloads", i.parsed_payloads.select(*PARSED_COLUMNS), run_id))
    parsed = wh.read("parsed_payloads")
    step("payload_rejects", lambda: wh.replace("payload_rejects", rejected_payloads(parsed), run_id))

    for name in ("regions", "provinces", "factory_types", "levels"):
        df, key = dims[name]
        step(name, lambda df=df, key=key, name=name: wh.upsert(name, df, [key], run_id, check_unique=False))

    # Stations resolve against the provinces just upserted, once for both steps.
    @cache
    def resolved() -> DataFrame:
        scratch_root(spark)
        split = stations.split_addresses(stations.latest_station_answers(parsed))
        return stations.resolve_stations(split, wh.read("provinces")).checkpoint()

    step("station_rejects", lambda: wh.replace("station_rejects", stations.rejected_stations(resolved()), run_id))
    # Today's station rows are one per station code by construction (grouped by code).
    # Until the warehouse holds a station table, the stored one is the target.
    step(
        "stations",
        lambda: wh.upsert(
            "stations",
            stations.accepted_stations(resolved()),
            ["station_code"],
            run_id,
            check_unique=False,
            initial=i.stored_stations,
        ),
    )

    step("burned_areas", lambda: wh.replace("burned_areas", i.burned, run_id, partition_by=["year"]))
    step("factory_areas", lambda: wh.replace("factory_areas", i.factories, run_id, partition_by=["province_id"]))

    # Typed once for both steps, and only when one of them still has to run.
    typed = cache(lambda: typed_once(accepted_readings(parsed), i.history))
    step("reading_rejects", lambda: wh.replace("reading_rejects", readings.null_key_rows(typed()), run_id))
    step("readings", lambda: merge_readings(wh, typed(), i.stored_readings, run_id))
    publish_warehouse_views(wh)
    return wh


def typed_once(live: DataFrame, history: DataFrame) -> DataFrame:
    """Live and history rows with their source, parsed once and kept in the checkpoint folder."""
    scratch_root(live.sparkSession)
    return readings.stacked(live, history).checkpoint()


def merge_readings(wh: Warehouse, typed: DataFrame, stored: DataFrame, run_id: str) -> None:
    """Merge typed rows into the readings table; ``stored`` is the target of the first run.

    Later runs write what changes to ``reading_changes`` and then replace the
    days concerned. Their new rows are committed first, so a run that stopped
    while replacing days is finished by the next one.
    """
    live, history = (typed.where(F.col("source") == source) for source in (readings.LIVE, readings.HISTORY))
    table = wh.current("readings")
    if table is None or not table.partition_by:
        merged = readings.refresh(live, history, wh.read_or("readings", stored))
        wh.replace("readings", merged, run_id, partition_by=["date"], sort_by=["station_code"])
        return
    days = wh.current("changed_days")
    if days and days.run_id != table.run_id:
        replace_changed_days(wh)
    if not wh.done_in_run("readings", run_id):
        wh.replace("reading_changes", readings.refresh_changes(live, history, wh.read("readings")), run_id)
        wh.replace("changed_days", readings.apply_changes(wh.read("reading_changes"), wh.read("readings")), run_id)
        replace_changed_days(wh)


def replace_changed_days(wh: Warehouse) -> None:
    """Put the committed rows of the changed days in place of the old ones."""
    wh.overwrite_partitions("readings", wh.read("changed_days"), wh.current("changed_days").run_id, sort_by=["station_code"])


def readings_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a refresh changes in the stored readings, written as a table of its own for copies that follow along."""
    i = Inputs(spark, data_dir)
    wh, run = _fresh(spark, "change-feed")
    wh.replace("reading_changes", readings.refresh_changes(i.live, i.history, i.stored_readings), run)
    return wh.read("reading_changes")


# Tables of the reporting model with their documented keys.
MODEL_KEYS = {
    "pm2_5": ["date", "province_id", "region_id", "station_code", "level"],
    "dates": ["date"],
    "provinces": ["province_id"],
    "regions": ["region_id"],
    "factory_types": ["factory_type_id"],
    "level": ["level"],
    "stations": ["station_code"],
    "burned_areas": ["region_id", "province_id", "date"],
    "province_factories": ["factory_type_id", "region_id", "province_id"],
    "station_summary": ["station_code", "avg_level", "max_level", "min_level"],
}


def write_reporting_model(wh: Warehouse, i: Inputs, run_id: str) -> None:
    """Write the three facts of the reporting model and their shared dimensions.

    Repeated ids of a tab are written as they are; ``key_report`` counts them.
    Readings and stations feed several tables and are derived once.
    """
    scratch_root(wh.spark)
    merged, stations_now = i.readings.checkpoint(), i.stations.checkpoint()
    burned = marts.conform_to_region(marts.burned_areas_dated(i.burned), i.provinces, ["year", "province_id", "region_id", "burned_area", "date"])
    model = {
        "pm2_5": marts.enriched_readings(merged, stations_now, i.provinces, i.levels),
        "dates": marts.reading_calendar(merged),
        "provinces": i.province_rows,
        "regions": i.region_rows,
        "factory_types": i.factory_type_rows,
        "level": i.levels,
        "stations": stations_now,
        "burned_areas": burned,
        "province_factories": areas.conform_factories(i.factories, i.provinces),
        "station_summary": marts.station_summary(merged, i.levels),
    }
    for name, df in model.items():
        wh.replace(name, df, run_id)


def key_report(wh: Warehouse) -> DataFrame:
    """Rows of each table of the reporting model, rows that repeat a key, and rows with a NULL in their key."""
    reports = []
    for name, keys in MODEL_KEYS.items():
        has_null = reduce(or_, [F.col(key).isNull() for key in keys])
        groups = wh.read(name).groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).withColumn("_null", has_null)
        counts = groups.agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("keys"), F.sum(F.when(F.col("_null"), F.col("n"))).alias("nulls"))
        rows = F.coalesce("rows", F.lit(0))
        reports.append(counts.select(
            F.lit(name).alias("table_name"), rows.alias("row_count"), (rows - F.col("keys")).alias("repeated_key_count"), F.coalesce("nulls", F.lit(0)).alias("null_key_count")
        ))
    return reduce(DataFrame.unionByName, reports)


def publish_reporting_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the whole reporting model for dashboards and check its documented keys."""
    wh, run = _fresh(spark, "reporting-model")
    write_reporting_model(wh, Inputs(spark, data_dir), run)
    return key_report(wh)


def _fresh(spark: SparkSession, prefix: str) -> tuple[Warehouse, str]:
    root = new_scratch_path(spark, prefix)
    return Warehouse(spark, root), uuid.uuid4().hex[:8]


# -- single steps against a fresh warehouse ---------------------------------


def _load_dimension(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    df, key = _dimension_sources(Inputs(spark, data_dir))[name]
    wh, run = _fresh(spark, f"load-{name}")
    wh.upsert(name, df, [key], run)
    return wh.read(name)


def load_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the region tab and upsert it into the region table."""
    return _load_dimension(spark, data_dir, "regions")


def load_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the province tab and upsert it into the province table."""
    return _load_dimension(spark, data_dir, "provinces")


def load_factory_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the factory-type tab and upsert it into the factory-type table."""
    return _load_dimension(spark, data_dir, "factory_types")


def load_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the band tab and upsert it into the level table."""
    return _load_dimension(spark, data_dir, "levels")


def load_burned_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the wildfire tab and replace the burned-area fact, partitioned by year."""
    wh, run = _fresh(spark, "load-burned")
    wh.replace("burned_areas", Inputs(spark, data_dir).burned, run, partition_by=["year"])
    return wh.read("burned_areas")


def load_factory_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the factory-area tab and replace the fact, partitioned by province."""
    wh, run = _fresh(spark, "load-factories")
    wh.replace("factory_areas", Inputs(spark, data_dir).factories, run, partition_by=["province_id"])
    return wh.read("factory_areas")


def payload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine landed answers that cannot give a reading, with the reason."""
    wh, run = _fresh(spark, "payload-rejects")
    wh.replace("payload_rejects", Inputs(spark, data_dir).payload_rejects, run)
    return wh.read("payload_rejects")


def station_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine stations whose address is too short or names no known province."""
    wh, run = _fresh(spark, "station-rejects")
    wh.replace("station_rejects", Inputs(spark, data_dir).station_rejects, run)
    return wh.read("station_rejects")


def upsert_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert today's station rows into the stored station table by station code."""
    i = Inputs(spark, data_dir)
    wh, run = _fresh(spark, "stations")
    wh.upsert("stations", i.station_dimension, ["station_code"], run, check_unique=False, initial=i.stored_stations)
    return wh.read("stations")


def refresh_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge stored, history and live readings into the readings table (live wins)."""
    i = Inputs(spark, data_dir)
    wh, run = _fresh(spark, "readings")
    typed = typed_once(i.live, i.history)
    wh.replace("reading_rejects", readings.null_key_rows(typed), run)
    merge_readings(wh, typed, i.stored_readings, run)
    return wh.read("readings")


def full_reload_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the readings table from history and live answers alone."""
    i = Inputs(spark, data_dir)
    wh, run = _fresh(spark, "reload")
    typed = typed_once(i.live, i.history)
    wh.replace("reading_rejects", readings.null_key_rows(typed), run)
    merged = readings.full_reload(typed.where(F.col("source") == readings.LIVE), typed.where(F.col("source") == readings.HISTORY))
    wh.replace("readings", merged, run, partition_by=["date"], sort_by=["station_code"])
    return wh.read("readings")


def replay_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings table as one daily run per landing day would have left it, caught up in a single run."""
    i = Inputs(spark, data_dir)
    scratch_root(spark)
    live = i.parsed_payloads.where(F.col("outcome") == ACCEPTED).select("date", "station_code", "value", F.to_date("landed_at").alias("landed_on")).checkpoint()
    history = i.history.checkpoint()
    last_day = i.raw("station_payloads").agg(F.to_date(F.max("landed_at"))).first()[0]
    wh, run = _fresh(spark, "replay")
    wh.replace("reading_rejects", readings.null_key_rows(readings.stacked(live, history)), run)
    wh.replace("readings", readings.replay(live, history, i.stored_readings, last_day), run, partition_by=["date"], sort_by=["station_code"])
    return wh.read("readings")


def daily_warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole daily run into a fresh warehouse; returns the readings table."""
    wh = refresh_warehouse(spark, data_dir, new_scratch_path(spark, "warehouse"), uuid.uuid4().hex[:8])
    return wh.read("readings")


def resume_interrupted_refresh(spark: SparkSession, data_dir: str, stop_after: str = "stations") -> DataFrame:
    """Stop the daily run after a step, start it again, and return the readings table."""
    root, run = new_scratch_path(spark, "warehouse"), uuid.uuid4().hex[:8]
    try:
        refresh_warehouse(spark, data_dir, root, run, stop_after=stop_after)
    except RefreshInterrupted:
        pass
    return refresh_warehouse(spark, data_dir, root, run).read("readings")


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a warehouse, publish its views, and list each view with its row count."""
    wh = refresh_warehouse(spark, data_dir, new_scratch_path(spark, "warehouse"), uuid.uuid4().hex[:8])
    counts = None
    for name in VIEW_NAMES:
        part = spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("view_name"), "row_count")
        counts = part if counts is None else counts.unionByName(part)
    return counts


# -- reference SQL (DuckDB) -------------------------------------------------------
# For the jobs, the SQL states the rows of the table the job leaves behind.

LOAD_REGIONS_SQL = f"SELECT {integer_sql('region_id')} AS region_id, region_name FROM region_sheet"

LOAD_PROVINCES_SQL = BASE_SQL + "SELECT province_id, province_name, region_id FROM province_rows"

LOAD_FACTORY_TYPES_SQL = BASE_SQL + "SELECT factory_type_id, factory_type_name FROM factory_type_rows"

LOAD_LEVELS_SQL = BASE_SQL + "SELECT level, min, max, description FROM levels"

LOAD_BURNED_AREAS_SQL = BASE_SQL + "SELECT year, province_id, burned_area FROM burned"

LOAD_FACTORY_AREAS_SQL = BASE_SQL + "SELECT factory_type_id, province_id, province_factory_area FROM factories"

PAYLOAD_REJECTS_SQL = BASE_SQL + """
SELECT fetch_id, requested_id, http_status, error, outcome AS reason FROM parsed_payloads WHERE outcome <> 'accepted'"""

STATION_REJECTS_SQL = BASE_SQL + "SELECT station_code, station_address, province_text, reason FROM station_rejects"

UPSERT_STATIONS_SQL = BASE_SQL + "SELECT station_code, station_name, station_address, lat, long, province_id FROM stations"

REFRESH_READINGS_SQL = BASE_SQL + "SELECT date, station_code, value FROM readings"

READINGS_CHANGE_FEED_SQL = BASE_SQL + """,
old AS (SELECT date, station_code, max(value) AS value FROM stored_readings GROUP BY 1, 2)
SELECT date, station_code, CASE WHEN o.date IS NULL THEN 'insert' ELSE 'update' END AS change, o.value AS old_value, r.value AS new_value
FROM readings r LEFT JOIN old o USING (date, station_code)
WHERE o.date IS NULL OR o.value IS DISTINCT FROM r.value"""

FULL_RELOAD_READINGS_SQL = BASE_SQL + """,
reload_sources AS (
  SELECT date, station_code, value, 0 AS r FROM live UNION ALL SELECT date, station_code, value, 1 FROM typed_history
),
reload_merged AS (
  SELECT date, station_code, min(r) AS best,
    max(value) FILTER (WHERE r = 0) AS v0, max(value) FILTER (WHERE r = 1) AS v1
  FROM reload_sources WHERE date IS NOT NULL AND station_code IS NOT NULL GROUP BY 1, 2
)
SELECT date, station_code, CASE best WHEN 0 THEN v0 ELSE v1 END AS value FROM reload_merged"""

DAILY_WAREHOUSE_REFRESH_SQL = REFRESH_READINGS_SQL

RESUME_INTERRUPTED_REFRESH_SQL = REFRESH_READINGS_SQL

REPLAY_DAILY_RUNS_SQL = BASE_SQL + """,
landed AS (
  SELECT l.date, l.station_code, l.value, CAST(p.landed_at AS DATE) AS day FROM live l JOIN station_payloads p USING (fetch_id)
),
ranked AS (
  SELECT date, station_code, value, day,
    CASE WHEN day = (SELECT CAST(max(landed_at) AS DATE) FROM station_payloads) THEN 0 ELSE 2 END AS r FROM landed
  UNION ALL SELECT date, station_code, value, NULL, 1 FROM typed_history
  UNION ALL SELECT date, station_code, value, NULL, 3 FROM stored_readings
),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY date, station_code ORDER BY r, day DESC NULLS LAST, value DESC NULLS LAST) AS n
  FROM ranked WHERE date IS NOT NULL AND station_code IS NOT NULL
)
SELECT date, station_code, value FROM ordered WHERE n = 1"""

_MODEL_SOURCES = {
    "pm2_5": "enriched",
    "dates": "(SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM readings)",
    "provinces": "province_rows",
    "regions": f"(SELECT {integer_sql('region_id')} AS region_id FROM region_sheet)",
    "factory_types": "factory_type_rows",
    "level": "levels",
    "stations": "stations",
    "burned_areas": "(SELECT b.*, p.region_id FROM burned_dated b LEFT JOIN provinces p USING (province_id))",
    "province_factories": "(SELECT f.*, p.region_id FROM factories f LEFT JOIN provinces p USING (province_id))",
    "station_summary": "summary",
}

PUBLISH_REPORTING_MODEL_SQL = BASE_SQL + """,
stats AS (
  SELECT station_code, CAST(floor(round(avg(value), 9)) AS BIGINT) AS a, CAST(round(max(value)) AS BIGINT) AS x, CAST(round(min(value)) AS BIGINT) AS n
  FROM readings GROUP BY 1
),
summary AS (
  SELECT station_code, a.level AS avg_level, x.level AS max_level, n.level AS min_level FROM stats s
  LEFT JOIN usable_levels a ON s.a BETWEEN a.min AND a.max
  LEFT JOIN usable_levels x ON s.x BETWEEN x.min AND x.max
  LEFT JOIN usable_levels n ON s.n BETWEEN n.min AND n.max
)
""" + " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, count(*) - count(DISTINCT row({', '.join(keys)})) AS repeated_key_count, "
    f"count(*) FILTER (WHERE {' OR '.join(f'{key} IS NULL' for key in keys)}) AS null_key_count FROM {_MODEL_SOURCES[name]}"
    for name, keys in MODEL_KEYS.items()
)
