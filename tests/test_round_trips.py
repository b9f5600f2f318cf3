"""Exports read back to the same rows, and text exports profile the same."""

from __future__ import annotations

import json
import os
import random
import tempfile

import pytest
from pyspark.sql import types as T

from tallyspark.operators import kpi, profile
from tallyspark.sources import  read_json, write_result

from .helpers import rows_of_spark


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="run-test-")


COLUMNS = ["journey_id", "user_id", "journey_name", "status", "step_count"]


def _profile_rows(p: profile.Profile):
    return {
        "types": rows_of_spark(p.types),
        "completeness": rows_of_spark(p.completeness),
        "numeric": rows_of_spark(p.numeric),
        "text": rows_of_spark(p.text),
        "top": rows_of_spark(p.top),
        "flags": rows_of_spark(p.flags),
        "dataset": rows_of_spark(p.dataset()),
    }


def test_kpi_definitions_from_json_records(spark):
    folder = fresh_dir()
    path = os.path.join(folder, "kpis.json")
    # Made-up KPI definitions for the test.
    with open(path, "w") as f:
        json.dump(
            [
                {"name": "total", "column": "x", "aggregation": "sum", "target": 10, "higher_is_better": True},
                {"name": "typical", "column": "x", "aggregation": "median", "target": 3, "higher_is_better": False},
                {"name": "weird", "column": "x", "aggregation": "mode"},
            ],
            f,
        )
    defs = [
        kpi.KpiDefinition(
            r["name"], r["column"], r["aggregation"], r.get("target"), r.get("higher_is_better", True)
        )
        for r in json.load(open(path))
    ]
    data = spark.createDataFrame([("1",), ("2",), (" 4 ",), ("x",), (None,)], "x string")
    values = kpi.kpi_values(data, defs)
    got = {r["name"]: (r["actual"], r["error"]) for r in values.collect()}
    assert got == {"total": (7.0, None), "typical": (2.0, None), "weird": (None, "unknown aggregation")}
    status = {r["name"]: r["status"] for r in kpi.kpi_status(values, kpi.definitions_frame(spark, defs)).collect()}
    assert status == {"total": "YELLOW" if 7.0 >= 10 * 0.8 else "RED", "typical": "GREEN", "weird": "ERROR"}
    health = kpi.kpi_health(kpi.kpi_status(values, kpi.definitions_frame(spark, defs))).first()
    assert (health["total_kpis"], health["green"], health["health_score"]) == (3, 1, 33.3)


def test_top_values_ties_break_by_value(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "a", "c", "a", "b", "d", " a"]], "t string")
    p = profile.Profile(df, ["t"], top_n=3)
    got = [(r["rank"], r["value"], r["count"]) for r in p.top.orderBy("rank").collect()]
    assert got == [(1, "a", 2), (2, "b", 2), (3, " a", 1)]
    assert p.flags.first()["quality_flags"] == []


def _ranking(spark, rows):
    from tallyspark.operators import features as fx

    numeric = ["seg_actions", "delivered", "journeys"]
    q = fx.feature_quality(rows, ["plan", *numeric, "country"])
    c = fx.feature_correlation(rows, numeric, "target")
    mi = fx.mutual_information(fx.binned_table(rows, numeric + ["target"], ["plan", "country"]))
    return rows_of_spark(fx.rank_features(q, c, mi))
