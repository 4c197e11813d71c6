"""Every query that has reference SQL beside it (``<NAME>_SQL``) must match it at sf0.01.

The SQL constants state each result in plain SQL with default parameters; they
run in DuckDB over the same landed tables.
"""

from __future__ import annotations

import importlib
import os
import pkgutil

import pytest

import forgewatch.operators
import forgewatch.plans
import forgewatch.sources
import forgewatch.streaming
from tests.oracle import assert_same


def _pairs():
    out = []
    for pkg in (forgewatch.operators, forgewatch.plans, forgewatch.streaming, forgewatch.sources):
        for info in pkgutil.iter_modules(pkg.__path__):
            mod = importlib.import_module(f"{pkg.__name__}.{info.name}")
            for attr in dir(mod):
                if attr.endswith("_SQL") and attr.isupper():
                    fn = getattr(mod, attr[:-4].lower(), None)
                    if callable(fn):
                        out.append(pytest.param(fn, getattr(mod, attr), id=attr[:-4].lower()))
    return out


@pytest.mark.parametrize("fn,sql", _pairs())
def test_matches_reference_sql(spark, sf_small, fn, sql):
    assert_same(fn(spark, sf_small), sql, sf_small)


@pytest.mark.parametrize("fn,sql", _pairs())
def test_matches_reference_sql_on_odd_rows(spark, fn, sql):
    """The same comparison on tables with nulls, repeated rows and repeated keys."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-row tables")
    assert_same(fn(spark, folder), sql, folder)
