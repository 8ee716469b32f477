"""Every query that has an independent SQL statement returns the same rows as DuckDB.

Queries are found by convention: a function ``name`` in a ``dockflow.plans``
module with a constant ``NAME_SQL`` beside it. Both run over the same tables, the
small clean folder and the folder of odd rows (nulls, repeats, junk text).
"""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import dockflow.plans
from compare import duckdb_over, rows_equal

ORDERED = {"activity_preview", "first_stations", "named_site_summary"}


def _pairs():
    out = []
    for info in pkgutil.iter_modules(dockflow.plans.__path__):
        mod = importlib.import_module(f"dockflow.plans.{info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(mod, attr[:-4].lower(), None)
                if callable(fn):
                    out.append(pytest.param(fn, getattr(mod, attr), id=fn.__name__))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("fn,sql", _pairs())
def test_matches_sql(spark, data_dir, folder, fn, sql):
    root = f"{data_dir}/{folder}"
    got = fn(spark, root)
    expected = duckdb_over(root).execute(sql).fetchall()
    ok, why = rows_equal(got.collect(), expected, ordered=fn.__name__ in ORDERED)
    assert ok, why
