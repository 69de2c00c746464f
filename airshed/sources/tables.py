"""Declared schemas of the raw inputs and a reader for a folder of them.

Each raw input is one Parquet dataset named after the table. Reading with a
declared schema keeps column types stable (a partition column such as a
station code is never re-inferred as a number) and lets Catalyst prune
columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, D, I = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    # Readings history tab: all text, exactly as exported.
    "pm25_sheet": _schema(("date", S), ("station_code", S), ("value", S)),
    # Landed answers of the station service, one row per request.
    "station_payloads": _schema(
        ("fetch_id", L),
        ("requested_id", S),
        ("fetched_at", T.TimestampType()),
        ("landed_at", T.TimestampType()),
        ("http_status", I),
        ("body", S),
        ("error", S),
    ),
    # Tables stored by an earlier run.
    "stored_readings": _schema(("date", T.DateType()), ("station_code", S), ("value", D)),
    "stored_stations": _schema(
        ("station_code", S),
        ("station_name", S),
        ("station_address", S),
        ("lat", D),
        ("long", D),
        ("province_id", L),
    ),
    # Dimension and fact tabs: all text.
    "province_sheet": _schema(("province_id", S), ("province_name", S), ("region_id", S)),
    "region_sheet": _schema(("region_id", S), ("region_name", S)),
    "factory_type_sheet": _schema(("factory_type_id", S), ("factory_type_name", S)),
    "factory_area_sheet": _schema(("factory_type_id", S), ("province_id", S), ("province_factory_area", S)),
    "burned_area_sheet": _schema(("year", S), ("province_id", S), ("burned_area", S)),
    "level_sheet": _schema(("Level", S), ("Min", S), ("Max", S), ("description", S)),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(data_dir, name))


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"
