"""Pearson correlations over pairwise-complete rows.

All pairs needed by one report are computed as co-moment aggregates
(``regr_sxx/syy/sxy``) in a single pass that yields one row; the result is
reshaped into long ``(col_a, col_b, corr)`` rows. Only the upper triangle is
aggregated and mirrored, and single-target reports aggregate only the
target pairs, never the full matrix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridecast.functions.columns import log1p_or_null, safe_corr, self_corr, sqrt_or_null


# More distinct null patterns than this and the per-pattern summary is not
# small any more; the pair-exploding aggregation is used instead.
MAX_NULL_PATTERNS = 4096


def correlation_matrix(df: DataFrame, columns: Sequence[str], absolute: bool = True) -> DataFrame:
    """Every ordered pair of ``columns`` (diagonal included), signed or absolute.

    Rows are grouped by their null pattern (which listed columns are null);
    inside one pattern every pair is complete, so per pattern one pass of cheap
    sums (count, shifted sums, squares and cross-products, min and max) is
    enough, and a pair's pairwise-complete statistics are the sums over the
    patterns where both of its columns are present. Values are shifted by
    their column mean (one earlier pass) so the sums do not lose precision.
    The per-pattern table has one row per pattern present (a few dozen), which
    is all that reaches the driver.
    """
    cols = list(columns)
    x = {c: F.col(c).cast("double") for c in cols}
    shift_row = df.agg(*[F.avg(x[c]).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    shift = [float(shift_row[f"m{i}"] or 0.0) for i in range(len(cols))]
    d = [F.when(x[c].isNotNull(), x[c] - F.lit(shift[i])) for i, c in enumerate(cols)]
    mask = F.lit(0).cast("long")
    for i, c in enumerate(cols):
        mask = mask + F.when(x[c].isNull(), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(len(cols)):
        aggs += [F.sum(d[i]).alias(f"s{i}"), F.min(d[i]).alias(f"lo{i}"),
                 F.max(d[i]).alias(f"hi{i}")]
        for j in range(i, len(cols)):
            aggs.append(F.sum(d[i] * d[j]).alias(f"p{i}_{j}"))
    patterns = df.groupBy(mask.alias("mask")).agg(*aggs).limit(MAX_NULL_PATTERNS + 1).collect()
    if len(patterns) > MAX_NULL_PATTERNS:
        return correlation_matrix_exploded(df, cols, absolute)
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            lo_i, lo_j = min(i, j), max(i, j)
            n = sa = sb = saa = sbb = sab = 0.0
            amin = bmin = float("inf")
            amax = bmax = float("-inf")
            for g in patterns:
                if g["mask"] & ((1 << i) | (1 << j)):
                    continue
                n += g["n"]
                sa += g[f"s{i}"]
                sb += g[f"s{j}"]
                saa += g[f"p{i}_{i}"]
                sbb += g[f"p{j}_{j}"]
                sab += g[f"p{lo_i}_{lo_j}"]
                amin, amax = min(amin, g[f"lo{i}"]), max(amax, g[f"hi{i}"])
                bmin, bmax = min(bmin, g[f"lo{j}"]), max(bmax, g[f"hi{j}"])
            corr = None
            if n >= 2 and amax > amin and bmax > bmin:
                if i == j:
                    corr = 1.0
                else:
                    sxx, syy = saa - sa * sa / n, sbb - sb * sb / n
                    sxy = sab - sa * sb / n
                    if sxx > 0 and syy > 0:
                        corr = max(-1.0, min(1.0, sxy / (sxx * syy) ** 0.5))
            if corr is not None and absolute:
                corr = abs(corr)
            rows.append((a, b, corr))
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, corr double")


def correlation_matrix_exploded(df: DataFrame, columns: Sequence[str],
                                absolute: bool = True) -> DataFrame:
    """Same result, for inputs with very many null patterns.

    Each row is exploded into its upper-triangle pairs ``(a, b, x, y)`` inside
    the scan and three co-moment aggregates are grouped by pair, partially
    aggregated per task so only (pairs x tasks) rows are shuffled.
    """
    cols = list(columns)
    pairs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            pairs.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"),
                                  F.col(a).cast("double").alias("x"),
                                  F.col(b).cast("double").alias("y")))
    long = df.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")
    stats = long.groupBy("a", "b").agg(F.regr_sxx("y", "x").alias("sxx"),
                                        F.regr_syy("y", "x").alias("syy"),
                                        F.regr_sxy("y", "x").alias("sxy"))
    corr = (F.when(F.col("a") == F.col("b"), F.when(F.col("sxx") > 0, F.lit(1.0)))
            .when((F.col("sxx") > 0) & (F.col("syy") > 0),
                  F.least(F.lit(1.0), F.greatest(F.lit(-1.0),
                                                 F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))))))
    upper = stats.select("a", "b", corr.alias("corr"))
    lower = upper.filter(F.col("a") != F.col("b")).select(
        F.col("b").alias("a"), F.col("a").alias("b"), "corr")
    out = upper.unionByName(lower).select(F.col("a").alias("col_a"), F.col("b").alias("col_b"),
                                          "corr")
    if absolute:
        out = out.withColumn("corr", F.abs("corr"))
    return out


def target_correlations(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """Signed correlation of each listed column with ``target`` (one pass)."""
    cols = list(columns)
    aggs = []
    for i, c in enumerate(cols):
        expr = (self_corr(F.col(c).cast("double")) if c == target
                else safe_corr(F.col(c).cast("double"), F.col(target).cast("double")))
        aggs.append(expr.alias(f"__t_{i}"))
    wide = df.agg(*aggs)
    parts = ", ".join(f"'{c}', `__t_{i}`" for i, c in enumerate(cols))
    return wide.selectExpr(f"stack({len(cols)}, {parts}) AS (column, corr)")


def rank_by_abs_corr(corrs: DataFrame, name_col: str = "column") -> DataFrame:
    """Rank a small correlation table by |corr| descending, ties by name.

    The window has no partition key on purpose: its input is one row per
    column (a handful of rows), never fact rows.
    """
    order = Window.orderBy(F.col("abs_corr").desc_nulls_last(), F.col(name_col).asc())
    return (corrs.select(name_col, F.abs("corr").alias("abs_corr"))
            .withColumn("rank", F.row_number().over(order)))


def transform_comparison(df: DataFrame, column: str, target: str) -> DataFrame:
    """Correlation with the target of x, sqrt(x) and log1p(x) (out of domain: null)."""
    x = F.col(column).cast("double")
    y = F.col(target).cast("double")
    wide = df.agg(safe_corr(x, y).alias("raw"),
                  safe_corr(sqrt_or_null(x), y).alias("sqrt"),
                  safe_corr(log1p_or_null(x), y).alias("log"))
    return wide.selectExpr("stack(3, 'raw', raw, 'sqrt', sqrt, 'log', log) AS (form, corr)")
