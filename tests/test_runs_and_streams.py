"""Restartable weekly runs, history upserts, source loading and incremental streams."""

from __future__ import annotations

import os
import pathlib
import tempfile
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tallyspark.config import ReportConfig
from tallyspark.operators import channel
from tallyspark.operators.population import ChannelModel
from tallyspark.plans import jobs, weekly
from tallyspark.plans.jobs import channel_model
from tallyspark.sources import SchemaMismatch, Tables, load_sources, source_load_summary
from tallyspark.sources.schemas import SOURCE_SCHEMAS
from tallyspark.streaming import incremental

from .helpers import rows_of_spark


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="run-test-")


def report_files(report) -> set[str]:
    return {str(p) for p in pathlib.Path(report.folder, "reports").rglob("*.parquet")}


def test_weekly_run_resumes_after_a_stop_and_rerun_replaces(spark, sf0001, monkeypatch):
    out = fresh_dir()

    def fail(m):
        raise RuntimeError("storage is gone")

    stopped = weekly.WeeklyReport(spark, sf0001, out)
    with monkeypatch.context() as broken:
        broken.setitem(weekly.REPORTS, "churn_timing", fail)
        with pytest.raises(RuntimeError, match="storage is gone"):
            stopped.run()
    finished = report_files(stopped)
    assert finished
    with pytest.raises(FileNotFoundError):  # nothing is read of a run that didn't end
        weekly.WeeklyReport(spark, sf0001, out).output("headline")
    resumed = weekly.WeeklyReport(spark, sf0001, out)
    first = resumed.run()
    assert resumed.folder == stopped.folder
    assert finished < report_files(resumed)  # finished outputs are left as they were, none is written twice
    assert all(len(list(pathlib.Path(resumed.folder, "reports", n).glob("_SUCCESS"))) == 1 for n in weekly.REPORTS)
    first_counts = {n: resumed.output("reports", n).count() for n in weekly.REPORTS}
    again = weekly.WeeklyReport(spark, sf0001, out)
    headline = again.run().collect()
    assert len(headline) == 1 and first.collect() == headline  # the first run's frame still reads its own files
    assert again.folder != resumed.folder
    assert {n: again.output("reports", n).count() for n in weekly.REPORTS} == first_counts
    assert weekly.WeeklyReport(spark, sf0001, out).path() == again.path()
    assert len(list(pathlib.Path(out, "as_of=2026-04-15", "_published").glob("2*"))) == 2


@pytest.mark.parametrize("job", ["profile_dataset", "summary_report", "kpi_health", "rank_features", "export_report_files"])
def test_a_result_outlives_the_next_run(spark, sf0001, job):
    run = getattr(jobs, f"run_{job}")
    held = run(spark, sf0001)
    again = rows_of_spark(run(spark, sf0001))
    assert rows_of_spark(held) == again


def test_facts_for_several_dates_equal_those_of_each_date(spark, sf0001):
    m = channel_model(spark, sf0001)
    dates = [ReportConfig().at(d) for d in (date(2026, 3, 25), date(2026, 4, 15))]
    for cfg, model in zip(dates, m.materialize_dates(dates, fresh_dir())):
        alone = channel_model(spark, sf0001, cfg)
        for report in ("engagement_by_tier", "retention_by_behavior", "upgrade_rate", "free_to_paid"):
            assert rows_of_spark(weekly.REPORTS[report](model)) == rows_of_spark(weekly.REPORTS[report](alone)), report


def test_weekly_reports_equal_direct_reports(spark, sf0001):
    report = weekly.WeeklyReport(spark, sf0001, fresh_dir())
    report.run()
    m = channel_model(spark, sf0001)
    for name in ("treatment_lift", "weekly_cohort_retention", "activation_funnel"):
        direct = rows_of_spark(weekly.REPORTS[name](m))
        written = rows_of_spark(report.output("reports", name))
        assert direct == written, name


def test_history_upsert_replaces_only_its_date(spark, sf0001):
    root = fresh_dir()
    dates = [date(2026, 4, 8), date(2026, 4, 15), date(2026, 4, 8)]
    hist = weekly.weekly_metric_history(spark, sf0001, root, dates)
    got = hist.orderBy("as_of").collect()
    assert [r["as_of"] for r in got] == [date(2026, 4, 8), date(2026, 4, 15)]
    single = weekly.WeeklyReport(spark, sf0001, fresh_dir(), ReportConfig().at(date(2026, 4, 15))).run().first()
    assert got[1].asDict() == single.asDict()


def test_report_config_moves_with_the_run_date():
    cfg = ReportConfig().at(date(2026, 3, 25))
    assert cfg.snapshot_month == date(2026, 3, 1)
    assert cfg.active_week == date(2026, 3, 22)
    assert cfg.start == date(2025, 12, 1)


def test_load_fails_on_a_mistyped_or_missing_column(spark):
    bad = spark.createDataFrame([(1, "x")], "user_id string, primary_plan_type string")
    with pytest.raises(SchemaMismatch):
        Tables.of(spark, {"accounts": bad})


def test_load_summary_counts_repeats_and_bad_rows(spark):
    ts = datetime(2026, 1, 1)
    rows = [(1, "free", ts), (1, "free", ts), (None, "free", ts), (None, "free", ts), (2, None, None)]
    t = Tables.of(spark, {"accounts": spark.createDataFrame(rows, SOURCE_SCHEMAS["accounts"])})
    r = source_load_summary(t, ["accounts"]).first()
    assert (r["rows_read"], r["exact_repeats"], r["bad_rows"]) == (5, 2, 2)


def test_load_sources_quarantines_bad_rows(spark, sf0001):
    q = fresh_dir()
    tables, summary = load_sources(spark, sf0001, q, register_views=False)
    assert summary.count() == 12
    assert spark.read.parquet(os.path.join(q, "accounts")).count() == 0
    assert tables.accounts.count() == Tables(spark, sf0001).accounts.count()


# Connection rows invented for the test: one channel spelled three ways, a
# padded name, another type, repeats and rows for days long past.
CONNECTIONS = [
    (1, 10, "orbit", "oauth2", datetime(2026, 4, 1, 8), None, False, None),
    (2, 11, "Orbit", "oauth2", datetime(2026, 4, 1, 9), datetime(2026, 4, 1, 9), False, None),
    (3, 12, "orbit ", "oauth2", datetime(2026, 4, 1, 9), None, False, None),
    (4, 13, "lumen", "OAuth2", datetime(2026, 4, 2, 9), None, False, None),
    (5, 14, "lumen", "oauth2", datetime(2026, 4, 2, 23, 59), datetime(2026, 4, 2), True, None),
]
LATE = [
    (6, 15, "orbit", "oauth2", datetime(2025, 12, 24, 1), datetime(2025, 12, 24, 1), False, None),
    (1, 10, "orbit", "oauth2", datetime(2026, 4, 1, 8), None, False, None),
    (7, 16, "lumen", "oauth2", datetime(2026, 4, 2, 0, 1), None, False, None),
]


def _write_arrival(spark, folder, name, rows, table):
    spark.createDataFrame(rows, SOURCE_SCHEMAS[table]).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, name)
    )


def test_daily_connections_stream_survives_restart_and_late_rows(spark):
    src = fresh_dir()
    state = fresh_dir()
    _write_arrival(spark, src, "part-a", CONNECTIONS, "integrations")
    table = incremental.IncrementalTable(state, ["channel", "day"])
    stream = incremental.daily_connection_counts(incremental.source_stream(spark, src, "part-*", "integrations"))
    table.run_available(stream)
    _write_arrival(spark, src, "part-b", LATE, "integrations")
    # A new query on the same checkpoint: the restart must not recount part-a.
    stream = incremental.daily_connection_counts(incremental.source_stream(spark, src, "part-*", "integrations"))
    table.run_available(stream)
    table.run_available(stream)
    got = rows_of_spark(table.read(spark))
    everything = spark.createDataFrame(CONNECTIONS + LATE, SOURCE_SCHEMAS["integrations"])
    batch = channel.daily_connections(ChannelModel(Tables.of(spark, {"integrations": everything})))
    assert got == rows_of_spark(batch)


def test_first_activity_stream_lowers_first_dates_with_late_rows(spark):
    src = fresh_dir()
    state = fresh_dir()
    # Activity rows invented for the test.
    loaded = datetime(2026, 4, 1)
    actions = [
        (1, date(2026, 1, 10), "segment_create", 5, loaded),
        (1, date(2026, 1, 10), "segment_create", 5, loaded),
        (2, date(2025, 11, 1), "segment_create", 9, loaded),
        (3, date(2026, 2, 1), "Segment_Create", 4, loaded),
        (4, date(2026, 2, 1), "segment_update", None, loaded),
    ]
    late_actions = [(1, date(2025, 12, 2), "segment_delete", 1, loaded)]
    emails = [
        (1, date(2026, 1, 3), 100, {"sent": 5, "delivered": 4, "opened": 1, "bounced": 0}, loaded),
        (5, date(2026, 1, 3), 101, {"sent": 5, "delivered": 0, "opened": 0, "bounced": 0}, loaded),
        (5, date(2026, 1, 4), 102, None, loaded),
    ]
    late_emails = [(1, date(2025, 12, 20), 103, {"sent": 1, "delivered": 1, "opened": 0, "bounced": 0}, loaded)]
    _write_arrival(spark, src, "actions-a", actions, "segment_actions")
    _write_arrival(spark, src, "emails-a", emails, "email_sends")

    def streams():
        return incremental.first_activity(
            incremental.source_stream(spark, src, "actions-*", "segment_actions"),
            incremental.source_stream(spark, src, "emails-*", "email_sends"),
        )

    table = incremental.IncrementalTable(state, ["user_id"])
    table.run_available(streams())
    _write_arrival(spark, src, "actions-b", late_actions, "segment_actions")
    _write_arrival(spark, src, "emails-b", late_emails, "email_sends")
    table.run_available(streams())
    got = {r["user_id"]: (r["first_segment_date"], r["segment_actions"], r["first_email_date"]) for r in table.read(spark).collect()}
    assert got == {
        1: (date(2025, 12, 2), 11, date(2025, 12, 20)),
        4: (date(2026, 2, 1), None, None),
    }


def test_tables_from_the_catalog(spark, sf0001):
    Tables(spark, sf0001).accounts.createOrReplaceTempView("accounts")
    t = Tables.from_catalog(spark)
    assert t.accounts.count() == Tables(spark, sf0001).accounts.count()
    with pytest.raises(KeyError):
        t["no_such_table"]


def test_stream_without_rows_reads_as_an_empty_table(spark):
    src = fresh_dir()
    # One made-up connection of an untracked type: nothing to count.
    _write_arrival(spark, src, "part-a", [(1, 10, "orbit", "api_key", datetime(2026, 4, 1), None, False, None)], "integrations")
    table = incremental.IncrementalTable(fresh_dir(), ["channel", "day"])
    counts = incremental.daily_connection_counts(incremental.source_stream(spark, src, "part-*", "integrations"))
    table.run_available(counts)
    out = table.read(spark, counts)
    assert out.count() == 0 and out.columns == ["channel", "day", "connections", "new_signups"]
