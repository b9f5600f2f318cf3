"""Queries over the log of model-training runs (``experiment_runs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _number(value: str) -> F.Column:
    """A logged metric; NaN counts as no value."""
    return F.nanvl(F.col(value), F.lit(None).cast("double"))


def run_leaderboard(runs: DataFrame, metric: str, tag: str | None = None, top: int = 10) -> DataFrame:
    """The ``top`` runs by ``metric``, highest first, ties in log order.

    With ``tag``, only runs that carry exactly that tag. Runs without a value
    for the metric are left out.
    """
    if tag is not None:
        runs = runs.filter(F.array_contains("tags", tag))
    best = (
        runs.select("run_id", "name", "started_at", _number(f"metrics.{metric}").alias("metric_value"))
        .filter(F.col("metric_value").isNotNull())
        .orderBy(F.col("metric_value").desc(), "run_id")
        .limit(top)
    )
    # At most ``top`` rows are numbered.
    rank = F.row_number().over(Window.orderBy(F.col("metric_value").desc(), "run_id"))
    return best.select(rank.alias("rank"), "run_id", "name", "started_at", "metric_value")


def run_compare(runs: DataFrame, run_ids: list[int]) -> DataFrame:
    """Parameters and metrics of the chosen runs, one row per item and run.

    Items that none of the runs has are left out. ``is_best`` marks the run
    with a metric's highest value (the earliest in the log on a tie) and is
    NULL for parameters.
    """
    text, number = F.lit(None).cast("string"), F.lit(None).cast("double")
    items = [
        F.struct(
            F.lit("parameter").alias("kind"), F.lit(p).alias("item"),
            F.col(f"parameters.{p}").alias("parameter_value"), number.alias("metric_value"),
        )
        for p in runs.schema["parameters"].dataType.names
    ] + [
        F.struct(
            F.lit("metric").alias("kind"), F.lit(m).alias("item"),
            text.alias("parameter_value"), _number(f"metrics.{m}").alias("metric_value"),
        )
        for m in runs.schema["metrics"].dataType.names
    ]
    rows = runs.filter(F.col("run_id").isin(list(run_ids))).select("run_id", F.inline(F.array(*items)))
    item = Window.partitionBy("kind", "item")
    known = F.count("parameter_value").over(item) + F.count("metric_value").over(item)
    best = F.max_by("run_id", F.struct("metric_value", -F.col("run_id"))).over(item)
    return (
        rows.withColumns({"_known": known, "_best": best})
        .filter(F.col("_known") > 0)
        .select(
            "kind", "item", "run_id", "parameter_value", "metric_value",
            F.when(F.col("kind") == "metric", F.col("run_id") == F.col("_best")).alias("is_best"),
        )
    )


__all__ = ["run_compare", "run_leaderboard"]
