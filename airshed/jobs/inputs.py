"""Lazily built, shared inputs of one query over a folder of raw tables.

Each property builds its frame once, so a query that needs, say, both the
readings and the quarantine of landed answers reuses one parsed scan in its
plan. Nothing here runs a Spark job.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from airshed.operators.keys import one_row_per_key, upsert_by_key
from airshed.plans import marts, readings, sheets, stations
from airshed.sources.payloads import accepted_readings, parse_payloads, rejected_payloads
from airshed.sources.tables import read_table


class Inputs:
    """The raw tables under ``data_dir`` and the typed frames derived from them."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    # -- landed answers ---------------------------------------------------
    @cached_property
    def parsed_payloads(self) -> DataFrame:
        return parse_payloads(self.raw("station_payloads"))

    @cached_property
    def live(self) -> DataFrame:
        """payload readings: fetch_id, fetched_at, date, station_code, value."""
        return accepted_readings(self.parsed_payloads)

    @cached_property
    def payload_rejects(self) -> DataFrame:
        return rejected_payloads(self.parsed_payloads)

    # -- sheets -----------------------------------------------------------
    @cached_property
    def history(self) -> DataFrame:
        return sheets.typed_readings(self.raw("pm25_sheet"))

    @cached_property
    def stored_readings(self) -> DataFrame:
        return self.raw("stored_readings")

    @cached_property
    def stored_stations(self) -> DataFrame:
        return self.raw("stored_stations")

    @cached_property
    def province_rows(self) -> DataFrame:
        """Typed rows of the province tab, one per tab row."""
        return sheets.provinces(self.raw("province_sheet"))

    @cached_property
    def provinces(self) -> DataFrame:
        """One row per province id, for lookups of a province's region."""
        return one_row_per_key(self.province_rows, "province_id", ["province_name", "region_id"])

    @cached_property
    def region_rows(self) -> DataFrame:
        return sheets.regions(self.raw("region_sheet"))

    @cached_property
    def factory_type_rows(self) -> DataFrame:
        return sheets.factory_types(self.raw("factory_type_sheet"))

    @cached_property
    def factory_types(self) -> DataFrame:
        """One row per factory type id, for lookups of a type's name."""
        return one_row_per_key(self.factory_type_rows, "factory_type_id", ["factory_type_name"])

    @cached_property
    def levels(self) -> DataFrame:
        """Band rows as typed; overlapping or repeated bands each match on their own."""
        return sheets.levels(self.raw("level_sheet"))

    @cached_property
    def burned(self) -> DataFrame:
        return sheets.burned_areas(self.raw("burned_area_sheet"))

    @cached_property
    def factories(self) -> DataFrame:
        return sheets.factory_areas(self.raw("factory_area_sheet"))

    # -- stations ---------------------------------------------------------
    @cached_property
    def station_split(self) -> DataFrame:
        return stations.split_addresses(stations.latest_station_answers(self.parsed_payloads))

    @cached_property
    def station_resolved(self) -> DataFrame:
        return stations.resolve_stations(self.station_split, self.province_rows)

    @cached_property
    def station_dimension(self) -> DataFrame:
        return stations.accepted_stations(self.station_resolved)

    @cached_property
    def station_rejects(self) -> DataFrame:
        return stations.rejected_stations(self.station_resolved)

    @cached_property
    def stations(self) -> DataFrame:
        """Stored stations upserted with today's rows (one row per station code).

        Today's rows come from an aggregation by station code, so their keys
        are unique and never NULL by construction.
        """
        return upsert_by_key(self.stored_stations, self.station_dimension, ["station_code"], keyed_source=True)

    # -- readings ---------------------------------------------------------
    @cached_property
    def readings(self) -> DataFrame:
        """Merged readings: live beats history beats stored."""
        return readings.refresh(self.live, self.history, self.stored_readings)

    @cached_property
    def placed(self) -> DataFrame:
        return marts.placed_readings(self.readings, self.stations, self.provinces)

    @cached_property
    def enriched(self) -> DataFrame:
        return marts.enriched_readings(self.readings, self.stations, self.provinces, self.levels)
