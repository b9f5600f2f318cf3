"""Churn of paying accounts: point-in-time training rows, a model and risk tenths."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import lit_date, utc_date
from ..functions.ranking import numbered
from ..sources.tables import Tables
from .features import classifier_metrics


def churn_training_set(t: Tables, segment_marker: str = "segment", window_days: int = 28) -> DataFrame:
    """What was known of each paying account at each month's start, and whether it
    left in that month.

    The window before a month is no longer than a month, so a day of activity
    belongs to one month at most and all sources meet in a single aggregate
    on account and month. Rows that arrived after the month began are left out.
    """
    if window_days > 28:
        raise ValueError("the window before a month can span 28 days at most")

    def next_month(day: str) -> F.Column:
        return F.add_months(F.trunc(day, "month"), 1)

    def rows(df: DataFrame, day: str, **value: F.Column) -> DataFrame:
        """Activity inside the window of the month after it."""
        df = df.withColumn("month", next_month(day)).filter(F.col(day) >= F.date_sub("month", window_days))
        if "loaded_at" in df.columns:
            df = df.filter(F.col("loaded_at") < F.col("month").cast("timestamp"))
        return df.select("user_id", "month", *[v.alias(k) for k, v in value.items()])

    weeks = t.weekly_activity.withColumn("last_day", F.date_add("week", 6))
    weeks = weeks.filter(F.trunc("week", "month") == F.trunc("last_day", "month"))
    actions = t.segment_actions.filter(F.col("action_type").contains(segment_marker)).distinct()
    left = t.churn_details.distinct().select("user_id", F.trunc("churned_at", "month").alias("month"), F.lit(1).alias("left"))
    paying = t.monthly_profiles.filter(F.col("monthly_plan").isNotNull())
    parts = [
        paying.select("user_id", "month", F.col("monthly_plan").alias("plan")),
        rows(weeks, "week", active_days=F.col("active_days")),
        rows(actions, "action_date", segment_actions=F.col("all_action_count")),
        rows(t.email_sends.distinct(), "send_date", emails_delivered=F.col("sends.delivered")),
        left.filter("month is not null"),
    ]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    sums = ("active_days", "segment_actions", "emails_delivered", "left")
    months = stacked.groupBy("user_id", "month").agg(
        F.max("plan").alias("plan"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums]
    )
    earlier = Window.partitionBy("user_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    known = months.withColumn("past_churns", F.coalesce(F.sum("left").over(earlier), F.lit(0))).filter("plan is not null")
    accounts = t.accounts.select("user_id", utc_date("created_at").alias("created"))
    tenure = F.when(F.col("created") < F.col("month"), F.datediff("month", "created"))
    return known.join(accounts, "user_id", "left").select(
        "user_id", "month", "plan", tenure.alias("tenure_days"), "active_days", "segment_actions", "emails_delivered",
        "past_churns", (F.col("left") > 0).alias("churned"),
    )


COUNTS = ("tenure_days", "active_days", "segment_actions", "emails_delivered", "past_churns")


def _model_rows(rows: DataFrame) -> DataFrame:
    """Counts on a log scale; an unknown tenure reads 0 and is flagged."""
    scaled = {f"log_{c}": F.log1p(F.greatest(F.coalesce(F.col(c), F.lit(0)), F.lit(0)).cast("double")) for c in COUNTS}
    return rows.withColumns({**scaled, "no_tenure": F.col("tenure_days").isNull().cast("double")})


def fit_churn_model(rows: DataFrame) -> PipelineModel:
    """Logistic regression of ``churned`` on the training rows' features."""
    inputs = [*[f"log_{c}" for c in COUNTS], "no_tenure", "plan_flags"]
    return Pipeline(
        stages=[
            StringIndexer(inputCol="plan", outputCol="plan_index", handleInvalid="keep"),
            OneHotEncoder(inputCol="plan_index", outputCol="plan_flags"),
            VectorAssembler(inputCols=inputs, outputCol="features"),
            LogisticRegression(labelCol="label", regParam=0.001, maxIter=50),
        ]
    ).fit(_model_rows(rows).withColumn("label", F.col("churned").cast("double")))


def churn_probabilities(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with the model's ``churn_probability``."""
    probability = vector_to_array("probability")[1]
    return model.transform(_model_rows(rows)).select(*rows.columns, probability.alias("churn_probability"))


def churn_model_metrics(scored: DataFrame, base_rate: float, test_month: date) -> DataFrame:
    """Accuracy, precision, recall, F1 and ROC AUC per model and period.

    An account is predicted to leave when its probability is at least twice
    the training rows' churn rate, and not 0. The baseline knows only that rate.
    """
    both = scored.select(
        F.when(F.col("month") < lit_date(test_month), "training").otherwise("test").alias("period"),
        F.col("churned").cast("int").alias("label"),
        F.inline(
            F.array(
                F.struct(F.lit("model").alias("model"), F.col("churn_probability").alias("score")),
                F.struct(F.lit("baseline").alias("model"), F.lit(base_rate).alias("score")),
            )
        ),
    ).withColumn("predicted", ((F.col("score") >= min(1.0, 2 * base_rate)) & (F.col("score") > 0) & F.lit(base_rate > 0)).cast("int"))
    return classifier_metrics(both, "label", "predicted", "score", ["model", "period"])


def risk_tenths(scored: DataFrame) -> DataFrame:
    """Accounts with ``risk_decile`` 1 (likeliest to leave) to 10; the tenths differ
    by one row at most, the larger ones first."""
    ranked, n = numbered(scored, [F.col("churn_probability").desc(), F.col("user_id").asc()], "place")
    size, larger = divmod(n, 10)
    head = larger * (size + 1)
    place = F.col("place")
    tenth = F.when(place < head, F.floor(place / (size + 1))).otherwise(F.floor((place - head) / max(size, 1)) + larger)
    return ranked.select("user_id", "plan", "churn_probability", (tenth + 1).cast("int").alias("risk_decile"))


__all__ = [
    "churn_model_metrics", "churn_probabilities", "churn_training_set", "fit_churn_model", "risk_tenths",
]
