"""Every read-only reporting job agrees with its DuckDB statement."""

import pytest

from payvista.plans import jobs, loading
from payvista.plans import sql as SQL
from tests.compare import duck, same_rows
from tests.conftest import data_dir

# columns compared within the allowed error of the distinct-merchant estimate
APPROX = {"minute_rollup": (4,), "minute_active_merchants": (1,)}
MODULES = (jobs, loading)
JOBS = [n for n in SQL.names() if any(hasattr(m, n) for m in MODULES)]


def job(name):
    return next(getattr(m, name) for m in MODULES if hasattr(m, name))


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, name, sf):
    root = data_dir(sf)
    df = job(name)(spark, root)
    cols, expected = duck(root, SQL.load(name))
    assert df.columns == cols
    same_rows(df.collect(), expected, approx_cols=APPROX.get(name, ()))
