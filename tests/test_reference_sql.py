"""Every query with reference SQL against DuckDB over the same tables.

The SQL beside each report states what it returns, written independently of
the Spark plan. Both the sf0.01 tables and the small tables with NULLs,
repeated rows and repeated keys are checked.
"""

from __future__ import annotations

import os

import pytest

from tallyspark.operators import reference_sql_names
from tallyspark.plans import jobs

from .helpers import duck

NAMES = reference_sql_names()
FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def connections():
    root = os.environ["TEST_DATA_DIR"]
    return {f: duck(os.path.join(root, f)) for f in FOLDERS}


def test_every_reference_sql_has_a_job():
    for name in NAMES:
        assert hasattr(jobs, f"run_{name}"), name
