"""Every job with a DuckDB statement of its result returns exactly those rows."""

from __future__ import annotations

import importlib
import os

import pytest

from tests.conftest import data_dir, duck_views, sorted_rows

PLAN_MODULES = ["baskets", "buyers", "feeds", "sales", "dimensions", "keyed_times", "words", "text", "orders", "documents"]


def _pairs():
    out = []
    for module_name in PLAN_MODULES:
        module = importlib.import_module(f"tidemark.plans.{module_name}")
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = attr[:-4].lower()
                if hasattr(module, job):
                    out.append(pytest.param(module_name, job, attr, id=job))
    return out


FOLDERS = [f for f in ["sf0.001", "odd"] if os.path.isdir(os.path.join(os.environ["TEST_DATA_DIR"], f))]


@pytest.fixture(scope="module", params=FOLDERS)
def tables(request):
    folder = os.path.join(data_dir(), request.param)
    return folder, duck_views(folder)


@pytest.mark.parametrize("module_name,job,sql_name", _pairs())
def test_job_matches_sql(spark, tables, module_name, job, sql_name):
    folder, con = tables
    module = importlib.import_module(f"tidemark.plans.{module_name}")
    got = sorted_rows(getattr(module, job)(spark, folder).collect())
    want = sorted_rows(con.execute(getattr(module, sql_name)).fetchall())
    assert len(got) == len(want)
    assert got == want
