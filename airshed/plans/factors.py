"""What wildfire and factory area add to particulate levels, by regression with fixed effects."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.session import scratch_root

FACTORS = ("burned_area", "nearby_burned_area", "factory_area")
RESULT = "effects string, factor string, coefficient double, standard_error double, n bigint"
#: Directions that carry less than this share of the scaled sums are taken for rounding.
TOLERANCE = 1e-10


def panel_observations(side_by_side: DataFrame, provinces: DataFrame) -> DataFrame:
    """Complete province-years with their region, their factors as doubles and the fires in the rest of the region."""
    scratch_root(side_by_side.sparkSession)
    regions = provinces.where(F.col("region_id").isNotNull()).select("province_id", "region_id")
    # A row per province and year, which is read several times from here on; all readings stand behind it.
    placed = side_by_side.join(regions, "province_id").checkpoint()
    around = placed.groupBy("region_id", "year").agg(F.sum("burned_area").alias("_region_area"))
    complete = placed.join(around, ["region_id", "year"]).where("avg_value IS NOT NULL AND burned_area IS NOT NULL AND factory_area IS NOT NULL")
    # The areas are exact decimals, so the difference is exact as well.
    nearby = F.col("_region_area") - F.col("burned_area")
    return complete.select("province_id", "region_id", "year", "avg_value", *[c.cast("double").alias(n) for n, c in zip(FACTORS, [F.col("burned_area"), nearby, F.col("factory_area")])])


def solve(sums: pd.DataFrame, factors: Sequence[str]) -> list[tuple[str, float | None, float | None, int]]:
    """Coefficient, standard error and n of each factor from the sums of products of all pairs of terms.

    ``sums`` has a, b and total; the term ``y`` is what is explained. A factor that
    other terms can replace has no coefficient.
    """
    terms = sorted(set(sums["a"]) - {"y"})
    place = {term: i for i, term in enumerate([*terms, "y"])}
    products = np.zeros((len(place), len(place)))
    rows, columns = sums["a"].map(place), sums["b"].map(place)
    products[rows, columns] = products[columns, rows] = sums["total"]
    n = int(round(sum(products[place[t], place[t]] for t in terms if t.startswith("year "))))
    size = np.sqrt(np.diag(products)[:-1])
    scale = np.where(size > 0, size, 1.0)
    values, vectors = np.linalg.eigh(products[:-1, :-1] / np.outer(scale, scale))
    kept = values > TOLERANCE * max(values.max(), 1.0)
    inverse = (vectors[:, kept] / values[kept]) @ vectors[:, kept].T
    xy = products[:-1, -1] / scale
    left_over = max(products[-1, -1] - xy @ inverse @ xy, 0.0)
    free = n - int(kept.sum())
    found = []
    for factor in factors:
        i = place[factor]
        if size[i] == 0 or np.abs(vectors[i, ~kept]).max(initial=0.0) > np.sqrt(TOLERANCE):
            found.append((factor, None, None, n))
        else:
            error = np.sqrt(left_over / free * inverse[i, i]) / scale[i] if free > 0 else None
            found.append((factor, inverse[i] @ xy / scale[i], error, n))
    return found


def factor_panel(observations: DataFrame, target: str = "avg_value", factors: Sequence[str] = FACTORS, effects: Sequence[str] = ("region", "province")) -> DataFrame:
    """Least squares of ``target`` on any number of factors with a constant per year and one per area, for each kind of area.

    Spark sums the products of all pairs of terms that occur together; one task
    per kind of area then solves a system as large as there are areas and years.
    Returns one row per kind and factor, even without observations.
    """
    # A mean taken off all values changes the constants only, and keeps the sums small.
    centre = observations.agg(F.avg(target)).first()[0] or 0.0

    def terms(kind: str):
        area = F.concat(F.lit("area "), F.col(f"{kind}_id").cast("string"))
        constants = [F.struct(area.alias("term"), F.lit(1.0).alias("x")), F.struct(F.concat(F.lit("year "), F.col("year").cast("string")).alias("term"), F.lit(1.0).alias("x"))]
        return F.array(*constants, *[F.struct(F.lit(f).alias("term"), F.col(f).alias("x")) for f in factors], F.struct(F.lit("y").alias("term"), (F.col(target) - centre).alias("x")))

    both = observations.select(F.explode(F.array(*[F.struct(F.lit(kind).alias("effects"), terms(kind).alias("terms")) for kind in effects])).alias("_e"))
    first = both.select("_e.effects", "_e.terms", F.explode("_e.terms").alias("_a"))
    pairs = first.select("effects", "_a", F.explode(F.filter("terms", lambda t: t["term"] >= F.col("_a.term"))).alias("_b"))
    sums = pairs.groupBy("effects", F.col("_a.term").alias("a"), F.col("_b.term").alias("b")).agg(F.sum(F.col("_a.x") * F.col("_b.x")).alias("total"))

    def fitted(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        found = [(key[0], *row) for row in solve(rows, factors)]
        return pd.DataFrame(found, columns=["effects", "factor", "coefficient", "standard_error", "n"])

    asked = observations.sparkSession.createDataFrame([(e, f) for e in effects for f in factors], "effects string, factor string")
    fits = sums.groupBy("effects").applyInPandas(fitted, RESULT)
    return asked.join(fits, ["effects", "factor"], "left").select("effects", "factor", "coefficient", "standard_error", F.coalesce("n", F.lit(0)).alias("n"))
