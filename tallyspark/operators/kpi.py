"""KPI tracking: actual values from definitions, status against targets, and a
health roll-up.

All definitions compile into one aggregate over the table, so any number of
KPIs costs a single pass; results are one row per KPI.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.exprs import parse_number, pct, round_half_up
from ..functions.joins import join_null_safe
from ..functions.quantiles import exact_quantiles


@dataclass(frozen=True)
class KpiDefinition:
    name: str
    column: str
    aggregation: str
    target: float | None = None
    higher_is_better: bool = True
    warning_pct: float = 0.9
    critical_pct: float = 0.8


KPI_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("column", T.StringType()),
        T.StructField("aggregation", T.StringType()),
        T.StructField("target", T.DoubleType()),
        T.StructField("higher_is_better", T.BooleanType()),
        T.StructField("warning_pct", T.DoubleType()),
        T.StructField("critical_pct", T.DoubleType()),
    ]
)

AGGREGATIONS = ("sum", "mean", "average", "count", "count_distinct", "min", "max", "median")


def definitions_frame(spark: SparkSession, defs: list[KpiDefinition]) -> DataFrame:
    """KPI definitions as records (the shape they take when read from JSON)."""
    rows = [
        {**asdict(d), "target": None if d.target is None else float(d.target)} for d in defs
    ]
    return spark.createDataFrame(rows, KPI_SCHEMA)


def read_definitions(text: str) -> list[KpiDefinition]:
    """KPI definitions from a JSON array of records; only ``name``, ``column`` and
    ``aggregation`` are required."""
    return [KpiDefinition(**record) for record in json.loads(text)]


def _aggregate(column: str, aggregation: str) -> F.Column | None:
    v = parse_number(column)
    if aggregation == "sum":
        return F.sum(v)
    if aggregation in ("mean", "average"):
        return F.avg(v)
    if aggregation == "count":
        return F.count(v).cast("double")
    if aggregation == "count_distinct":
        return F.count_distinct(F.col(column).cast("string")).cast("double")
    if aggregation == "min":
        return F.min(v)
    if aggregation == "max":
        return F.max(v)
    if aggregation == "median":
        # Computed separately by a distributed exact quantile; see kpi_values.
        return F.lit(None).cast("double")
    return None


def kpi_values(df: DataFrame, defs: list[KpiDefinition], by: Sequence[str] = ()) -> DataFrame:
    """Actual value of each KPI (2 places) with ``actual_raw`` unrounded, per group of ``by``.

    ``count`` counts numeric values; ``count_distinct`` counts distinct non-NULL
    texts. A KPI other than count_distinct with no numeric value, or with an
    unknown aggregation, gets a NULL actual and an error.
    """
    aggs, entries = [], []
    for i, d in enumerate(defs):
        expr = _aggregate(d.column, d.aggregation)
        numeric = F.lit(True) if d.aggregation == "count_distinct" else None
        if expr is None:
            value, error = F.lit(None).cast("double"), F.lit("unknown aggregation")
        else:
            aggs.append(expr.cast("double").alias(f"_v{i}"))
            if numeric is None:
                aggs.append(F.count(parse_number(d.column)).alias(f"_n{i}"))
                has = F.col(f"_n{i}") > 0
            else:
                has = F.lit(True)
            value = F.when(has, F.col(f"_v{i}"))
            error = F.when(~has, F.lit("no numeric values"))
        entries.append(
            F.struct(
                F.lit(d.name).alias("name"),
                F.lit(d.column).alias("column_name"),
                F.lit(d.aggregation).alias("aggregation"),
                value.alias("actual_raw"),
                error.cast("string").alias("error"),
            )
        )
    # The row count keeps the groups when no definition has a known aggregation.
    base = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    rows = base.select(*by, F.inline(F.array(*entries)))
    medians = [d for d in defs if d.aggregation == "median"]
    if medians:
        values = None
        for d in medians:
            part = df.select(F.struct(F.lit(d.name).alias("name"), *by).alias("_name"), parse_number(d.column).alias("_x"))
            values = part if values is None else values.unionByName(part)
        med = exact_quantiles(values, "_name", "_x", [0.5]).select(
            "_name.*", F.col("quantile").alias("_median")
        )
        rows = join_null_safe(rows, med, ["name", *by], "left").withColumn(
            "actual_raw",
            F.when(F.col("aggregation") == "median", F.when(F.col("error").isNull(), F.col("_median"))).otherwise(
                F.col("actual_raw")
            ),
        )
    return rows.select(
        *by, "name", "column_name", "aggregation", round_half_up("actual_raw", 2).alias("actual"), "error", "actual_raw"
    )


def kpi_status(values: DataFrame, defs_frame: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Variance, variance percentage and GREEN / YELLOW / RED against the target.

    Higher is better: GREEN at or above target, YELLOW at or above
    target x min(warning, critical). Lower is better: GREEN at or below target,
    YELLOW at or below target / warning. No target gives NO_TARGET; an error
    row gives ERROR. Uses the unrounded actual. ``keep`` names columns of
    ``values`` to carry along, such as the groups'.
    """
    # One row per KPI definition: a small, bounded side.
    j = values.join(F.broadcast(defs_frame.select("name", "target", "higher_is_better", "warning_pct", "critical_pct")), "name", "left")
    a, t = F.col("actual_raw"), F.col("target")
    band = F.least(F.col("warning_pct"), F.col("critical_pct"))
    higher = F.when(a >= t, "GREEN").when(a >= t * band, "YELLOW").otherwise("RED")
    lower = F.when(a <= t, "GREEN").when(a <= t / F.col("warning_pct"), "YELLOW").otherwise("RED")
    status = (
        F.when(F.col("error").isNotNull() | a.isNull(), "ERROR")
        .when(t.isNull(), "NO_TARGET")
        .when(F.col("higher_is_better"), higher)
        .otherwise(lower)
    )
    scored = F.col("error").isNull() & a.isNotNull() & t.isNotNull()
    variance = a - t
    return j.select(
        *keep,
        "name",
        "actual",
        "target",
        F.when(scored, round_half_up(variance, 2)).alias("variance"),
        F.when(scored, F.when(t == 0, F.lit(0.0)).otherwise(round_half_up(variance * 100.0 / t, 2))).alias(
            "variance_pct"
        ),
        status.alias("status"),
    )


def kpi_health(status: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per group of ``by``, colour counts and health = 100 x green / all KPIs (errors and untargeted
    included), 0 when there are none."""
    agg = status.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_kpis"),
        F.count_if(F.col("status") == "GREEN").alias("green"),
        F.count_if(F.col("status") == "YELLOW").alias("yellow"),
        F.count_if(F.col("status") == "RED").alias("red"),
    )
    return agg.select(
        *by,
        F.col("total_kpis").cast("int"),
        F.col("green").cast("int"),
        F.col("yellow").cast("int"),
        F.col("red").cast("int"),
        F.coalesce(pct("green", "total_kpis", 1), F.lit(0.0)).alias("health_score"),
    )
