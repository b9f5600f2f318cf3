"""The weekly channel report as one restartable run.

``WeeklyReport(...).run()`` reads the twelve sources with declared schemas,
materializes the shared user facts once, writes each of the 23 reports, the
derived results, the quality checks, the headline row and the recommendations
as Parquet tables under ``<out_root>/as_of=<date>/<version>/``, and returns the headline.

Restart and rerun rules:

* every run writes a version folder of its own and publishes it at the end, so
  readers never see a mix of two runs, and keep what they read while another
  run goes on;
* a run that stopped part-way is resumed: outputs that were written completely
  stay as they are, the rest are written;
* a failed check is recorded as a row and never stops the run.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_REPORT, ReportConfig
from ..functions.shared import shared_root
from ..functions.versions import Versions, exists, is_written, mark
from ..operators import channel, insights, journeys, quality
from ..operators.population import ChannelModel
from ..sources.schemas import SOURCE_TABLES
from ..sources.tables import Tables, load_sources, source_load_summary

# The 23 channel reports of a weekly run, in report order.
REPORTS: dict[str, Callable[[ChannelModel], DataFrame]] = {
    "daily_connections": channel.daily_connections,
    "channel_summary": channel.channel_summary,
    "plan_distribution": channel.plan_distribution,
    "engagement_by_tier": channel.engagement_by_tier,
    "eligible_engagement": channel.eligible_engagement,
    "product_attachment": channel.product_attachment,
    "acquisition_conversion": channel.acquisition_conversion,
    "treatment_lift": channel.treatment_lift,
    "retention_by_behavior": channel.retention_by_behavior,
    "platform_churn": channel.platform_churn,
    "upgrade_rate": channel.upgrade_rate,
    "free_to_paid": channel.free_to_paid,
    "plan_tier_metrics": channel.plan_tier_metrics,
    "industry_breakdown": channel.industry_breakdown,
    "value_segments": channel.value_segments,
    "geography_breakdown": channel.geography_breakdown,
    "language_breakdown": channel.language_breakdown,
    "activation_funnel": journeys.activation_funnel,
    "time_to_value": journeys.time_to_value,
    "feature_conversion": journeys.feature_conversion,
    "product_stacking": journeys.product_stacking,
    "weekly_cohort_retention": journeys.weekly_cohort_retention,
    "churn_timing": journeys.churn_timing,
}

# Reports that are the same for every run date.
UNDATED_REPORTS = (
    "daily_connections", "plan_distribution", "product_attachment", "acquisition_conversion", "activation_funnel",
    "time_to_value", "feature_conversion", "weekly_cohort_retention", "churn_timing",
)


def report_frames(m: ChannelModel) -> dict[str, DataFrame]:
    return {name: fn(m) for name, fn in REPORTS.items()}


def derived_frames(r: dict[str, DataFrame], cfg: ReportConfig) -> dict[str, DataFrame]:
    return {
        "cohort_contrast": insights.cohort_contrast(
            r["treatment_lift"], r["retention_by_behavior"], r["upgrade_rate"], r["free_to_paid"]
        ),
        "funnel_dropoff": insights.funnel_dropoff(r["activation_funnel"]),
        "feature_lift_ranking": insights.feature_lift_ranking(r["feature_conversion"]),
        "stacking_effect": insights.stacking_effect(r["product_stacking"]),
        "retention_rates": insights.retention_rates(r["weekly_cohort_retention"], cfg.retention_offsets),
        "churn_windows": insights.churn_windows(r["churn_timing"]),
        "benchmark_scorecard": insights.benchmark_scorecard(
            r["channel_summary"], r["engagement_by_tier"], r["product_attachment"], cfg
        ),
    }


def check_frames(r: dict[str, DataFrame], d: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        "report_quality_checks": quality.report_quality_checks(r["channel_summary"], r["daily_connections"]),
        "rate_bound_checks": quality.rate_bound_checks(r),
        "lift_sign_checks": quality.lift_sign_checks(d["cohort_contrast"]),
        "count_consistency_check": quality.count_consistency_check(
            r["activation_funnel"], r["product_attachment"]
        ),
        "week_over_week_check": quality.week_over_week_check(r["daily_connections"]),
    }


class WeeklyReport:
    """One weekly run for an as-of date; see the module docstring."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_root: str,
        cfg: ReportConfig = DEFAULT_REPORT,
        parallelism: int = 8,
    ):
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        self.spark = spark
        self.data_dir = data_dir
        self.cfg = cfg
        self.versions = Versions(spark, os.path.join(out_root, f"as_of={cfg.as_of.isoformat()}"))
        self.folder: str | None = None
        # Outputs of one phase written concurrently.
        self.parallelism = parallelism

    def path(self, *parts: str) -> str:
        """A path in the version that this run writes, else in the one to read."""
        folder = self.folder or self.versions.current()
        if folder is None:
            raise FileNotFoundError(f"no finished run in {self.versions.root}")
        return os.path.join(folder, *parts)

    def _write_phase(self, folder: str, frames: dict[str, Callable[[], DataFrame]]) -> dict[str, DataFrame]:
        """Write the independent outputs of one phase and return them read back.

        Outputs not yet written by this run are submitted together from a small
        thread pool (Spark runs the jobs concurrently). When one fails, the others
        are still written before the error is raised.
        """

        def write(name: str) -> DataFrame:
            path = self.path(folder, name)
            if not is_written(self.spark, path):
                frames[name]().write.mode("overwrite").parquet(path)
            return self.spark.read.parquet(path)

        with ThreadPoolExecutor(max_workers=self.parallelism) as pool:
            written = {name: pool.submit(write, name) for name in frames}
        return {name: job.result() for name, job in written.items()}

    def run(self, model: ChannelModel | None = None, known: dict[str, DataFrame] | None = None) -> DataFrame:
        """Write all outputs, publish them and return the headline.

        ``model`` has facts that are already written, and ``known`` reports that
        are; by default the run loads the sources and computes all.
        """
        cfg = self.cfg
        self.folder = self.versions.resume()
        if model is None:
            model = ChannelModel(self._load(), cfg).materialize(self.path("_shared"))
        reports = self._write_phase("reports", {n: (lambda n=n, fn=fn: (known or {}).get(n) or fn(model)) for n, fn in REPORTS.items()})
        derived = self._write_phase("derived", {n: (lambda df=df: df) for n, df in derived_frames(reports, cfg).items()})
        checks = self._write_phase("checks", {n: (lambda df=df: df) for n, df in check_frames(reports, derived).items()})
        summary = self._write_phase("checks", {"quality_summary": lambda: quality.quality_summary(*checks.values())})["quality_summary"]
        headline = self._write_phase(
            "",
            {
                "headline": lambda: insights.headline_metrics(
                    derived["cohort_contrast"], reports["daily_connections"], reports["free_to_paid"], summary, cfg
                )
            },
        )["headline"]
        self._write_phase("derived", {"threshold_recommendations": lambda: insights.threshold_recommendations(headline)})
        self.versions.publish(self.folder)
        return headline

    def _load(self) -> Tables:
        """Read the sources with declared schemas; bad rows go to quarantine once per run."""
        loaded = self.path("sources", "_SUCCESS")
        if exists(self.spark, loaded):
            return usable_sources(self.spark, self.data_dir)
        tables, _ = load_sources(
            self.spark, self.data_dir, self.path("sources", "quarantine"), register_views=True
        )
        mark(self.spark, loaded)
        return tables

    def output(self, *parts: str) -> DataFrame:
        return self.spark.read.parquet(self.path(*parts))


def usable_sources(spark: SparkSession, data_dir: str) -> Tables:
    """The sources without the rows that a load puts into quarantine."""
    t = Tables(spark, data_dir)
    return Tables(spark, data_dir, {n: t[n].filter(F.col(t[n].columns[0]).isNotNull()) for n in SOURCE_TABLES})


def upsert_history(headline: DataFrame, history: Versions) -> None:
    """Replace the history row of the headline's as_of, leaving other dates unchanged."""
    before, after = history.current(), history.begin()
    if before is not None:
        others = headline.sparkSession.read.parquet(before).join(headline, "as_of", "left_anti")
        headline = others.unionByName(headline)
    headline.coalesce(1).write.parquet(after)  # a row per weekly run
    history.publish(after)


def weekly_metric_history(
    spark: SparkSession, data_dir: str, out_root: str, run_dates: list[date], cfg: ReportConfig = DEFAULT_REPORT
) -> DataFrame:
    """Run the weekly report for each date in order and upsert its headline row.

    The sources are read once for all dates, and reports that don't depend on the
    date are computed once.
    """
    history = Versions(spark, os.path.join(out_root, "history"))
    dates = sorted(set(run_dates))
    facts = Versions(spark, os.path.join(out_root, "facts")).begin()
    models = dict(zip(dates, ChannelModel(usable_sources(spark, data_dir), cfg).materialize_dates([cfg.at(d) for d in dates], facts)))
    known: dict[str, DataFrame] = {}
    for d in run_dates:
        report = WeeklyReport(spark, data_dir, os.path.join(out_root, "runs"), cfg.at(d))
        upsert_history(report.run(models[d], known), history)
        known = known or {n: report.output("reports", n) for n in UNDATED_REPORTS}
    return spark.read.parquet(history.current())


def export_report_files(reports: dict[str, DataFrame], folder: str, parallelism: int = 8) -> DataFrame:
    """Write each result as JSON records and as CSV with a header under ``folder``
    and return the rows each holds, read back from JSON. A result is computed
    once: its CSV is written from the records."""
    from ..sources.tables import write_result

    def export(item) -> DataFrame:
        name, df = item
        write_result(df, os.path.join(folder, name, "json"), "json")
        back = df.sparkSession.read.schema(df.schema).json(os.path.join(folder, name, "json"))
        write_result(back, os.path.join(folder, name, "csv"), "csv")
        return back

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        written = dict(zip(reports, pool.map(export, reports.items())))
    counts = []
    for name, back in written.items():
        counts.append(back.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("result"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


__all__ = [
    "REPORTS",
    "UNDATED_REPORTS",
    "WeeklyReport",
    "check_frames",
    "derived_frames",
    "export_report_files",
    "report_frames",
    "shared_root",
    "source_load_summary",
    "upsert_history",
    "usable_sources",
    "weekly_metric_history",
]
