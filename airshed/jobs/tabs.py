"""Loading of exported spreadsheet tabs into the raw tables that the daily run starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.sources.sheets import read_sheet_export
from airshed.sources.tables import table_path

# Columns of each tab that hold data; later ones are notes of the people who keep the tab.
TAB_RANGES = {
    "pm25_sheet": "A:C",
    "province_sheet": "A:C",
    "region_sheet": "A:B",
    "factory_type_sheet": "A:B",
    "factory_area_sheet": "A:C",
    "burned_area_sheet": "A:C",
    "level_sheet": "A:D",
}


def import_tabs(spark: SparkSession, export_dir: str, data_dir: str) -> None:
    """Write every tab exported under ``export_dir`` (``<tab>.csv``) as a new raw table of ``data_dir``.

    Cells stay text; an empty cell becomes NULL. A raw table that exists already is an error.
    """
    for tab, cell_range in TAB_RANGES.items():
        cells = read_sheet_export(spark, f"{export_dir.rstrip('/')}/{tab}.csv", cell_range)
        texts = cells.select(*[F.nullif(F.col(f"`{name}`"), F.lit("")).alias(name) for name in cells.columns])
        texts.write.mode("errorifexists").parquet(table_path(data_dir, tab))


def tab_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of the raw tab tables as (tab, cells), for comparing an import with its source."""
    rows = None
    for tab in TAB_RANGES:
        table = spark.read.parquet(table_path(data_dir, tab))
        part = table.select(F.lit(tab).alias("tab"), F.array(*[F.col(f"`{name}`") for name in table.columns]).alias("cells"))
        rows = part if rows is None else rows.unionByName(part)
    return rows
