"""Forecast of each customer's revenue in the next month."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import lit_date
from ..functions.joins import join_null_safe
from .features import regressor_metrics
from .revenue import month_of, total

INPUTS = ("last_1", "last_2", "last_3", "monthly_mean", "months", "since_last")


def revenue_history(orders: DataFrame, months: list[date]) -> DataFrame:
    """Per customer and forecast month: revenue ``y`` in it and what was known before.

    Customers of a month are the accounts with an earlier order.
    """
    sales = orders.groupBy("user_id", month_of("ordered_at").alias("sold")).agg(total(F.col("amount")).alias("r"))
    rows = sales.select("*", F.explode(F.array(*[lit_date(m) for m in months])).alias("month")).withColumn(
        "ago", F.months_between("month", "sold").cast("int")
    )
    past = F.col("ago") > 0

    def revenue(when: F.Column) -> F.Column:
        return total(F.when(when, F.col("r"))).cast("double")

    history = rows.filter("ago >= 0").groupBy("user_id", "month").agg(
        revenue(F.col("ago") == 0).alias("y"),
        *[revenue(F.col("ago") == n).alias(f"last_{n}") for n in (1, 2, 3)],
        revenue(past).alias("_all"),
        F.max(F.when(past, F.col("ago"))).cast("double").alias("months"),
        F.min(F.when(past, F.col("ago"))).cast("double").alias("since_last"),
    )
    return history.filter("months is not null").withColumn("monthly_mean", F.col("_all") / F.col("months")).drop("_all")


def fit_revenue_model(history: DataFrame) -> PipelineModel:
    """Linear regression of a month's revenue on the months before it."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(INPUTS), outputCol="features"),
            LinearRegression(labelCol="y", predictionCol="forecast", regParam=0.01),
        ]
    ).fit(history)


def forecast_errors(forecasts: DataFrame, by: str) -> DataFrame:
    """Errors of the model's forecast beside those of the last month's revenue, per group."""
    frames = []
    for prefix, column in (("naive", "last_1"), ("model", "forecast")):
        errors = regressor_metrics(forecasts, "y", column, [by])
        frames.append(errors.select(by, F.col("n").alias("customers"), *[F.col(c).alias(f"{prefix}_{c}") for c in ("mae", "rmse", "r2")]))
    return join_null_safe(frames[0], frames[1].drop("customers"), [by])


__all__ = ["fit_revenue_model", "forecast_errors", "revenue_history"]
