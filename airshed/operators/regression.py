"""Ordinary least squares with two regressors, from one distributed aggregate.

The fit needs only the means and the (co)variances of the columns, which
Spark computes in a single aggregation with numerically stable streaming
updates. The 2x2 normal equations are then solved in column arithmetic on
that one aggregate row, so the whole fit stays a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative size below which the regressors' covariance determinant counts as
# zero, i.e. the regressors are collinear and the fit has no unique solution.
SINGULAR_TOLERANCE = 1e-12


def ols_two(df: DataFrame, y: str, x1: str, x2: str, min_rows: int = 3) -> DataFrame:
    """One row: n, b0, b1, b2 of ``y = b0 + b1*x1 + b2*x2``.

    Rows with a NULL in any of the three columns are dropped. The
    coefficients are NULL when fewer than ``min_rows`` rows remain or the
    regressors are collinear (or constant).
    """
    rows = df.where(F.col(y).isNotNull() & F.col(x1).isNotNull() & F.col(x2).isNotNull())
    Y, X1, X2 = F.col(y).cast("double"), F.col(x1).cast("double"), F.col(x2).cast("double")
    s = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(Y).alias("my"),
        F.avg(X1).alias("m1"),
        F.avg(X2).alias("m2"),
        F.var_pop(X1).alias("v11"),
        F.var_pop(X2).alias("v22"),
        F.covar_pop(X1, X2).alias("v12"),
        F.covar_pop(X1, Y).alias("v1y"),
        F.covar_pop(X2, Y).alias("v2y"),
    )
    det = F.col("v11") * F.col("v22") - F.col("v12") * F.col("v12")
    scale = F.col("v11") * F.col("v22")
    ok = (F.col("n") >= min_rows) & (scale > 0) & (det > F.lit(SINGULAR_TOLERANCE) * scale)
    b1 = (F.col("v22") * F.col("v1y") - F.col("v12") * F.col("v2y")) / det
    b2 = (F.col("v11") * F.col("v2y") - F.col("v12") * F.col("v1y")) / det
    fitted = s.select(
        "n",
        "my",
        "m1",
        "m2",
        F.when(ok, b1).alias("b1"),
        F.when(ok, b2).alias("b2"),
    )
    b0 = F.col("my") - F.col("b1") * F.col("m1") - F.col("b2") * F.col("m2")
    return fitted.select("n", b0.alias("b0"), "b1", "b2")


def coefficient_rows(fit: DataFrame, names: tuple[str, str, str]) -> DataFrame:
    """Unpivot a fit row into (term, coefficient, n) rows."""
    i, a, b = names
    return fit.select(
        F.explode(
            F.array(
                F.struct(F.lit(i).alias("term"), F.col("b0").alias("coefficient")),
                F.struct(F.lit(a).alias("term"), F.col("b1").alias("coefficient")),
                F.struct(F.lit(b).alias("term"), F.col("b2").alias("coefficient")),
            )
        ).alias("t"),
        "n",
    ).select("t.term", "t.coefficient", "n")
