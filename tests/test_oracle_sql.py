"""Every job that has reference SQL beside its operator agrees with DuckDB.

A module constant NAME_SQL in etalage.operators states, in DuckDB SQL over
the raw shop tables, what the job etalage.plans.jobs.NAME returns.
"""

import importlib
import os
import pkgutil

import pytest

import etalage.operators
from etalage.plans import jobs
from tests.conftest import data_root, duck_over
from tests.helpers import assert_same_rows, rows_of_duck, rows_of_spark


def _cases():
    out = []
    modules = [f"etalage.operators.{info.name}" for info in pkgutil.iter_modules(etalage.operators.__path__)]
    for mod_name in modules + ["etalage.sources.files"]:
        mod = importlib.import_module(mod_name)
        for attr in dir(mod):
            if attr.endswith("_SQL") and attr.isupper():
                name = attr[:-4].lower()
                if hasattr(jobs, name):
                    out.append((name, getattr(mod, attr)))
    return sorted(out)


CASES = _cases()


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, which, name, sql):
    tables_dir = os.path.join(data_root(), which)
    actual = rows_of_spark(getattr(jobs, name)(spark, tables_dir))
    expected = rows_of_duck(duck_over(tables_dir), sql)
    assert_same_rows(actual, expected)
