"""Every job against its independent DuckDB statement, over the shared table folders."""

import os

import pytest

from regiostat.plans import queries
from regiostat.plans.reference import reference_names, reference_sql
from tests.conftest import duck_over
from tests.rows import norm_rows

# "odd" is a small copy of the tables with NULLs, repeated rows and repeated keys.
FOLDERS = ("sf0.001", "sf0.01", "odd")


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_dir):
    root = os.path.join(data_dir, request.param)
    return root, duck_over(root)


@pytest.mark.parametrize("name", reference_names())
def test_job_matches_reference(spark, folder, name):
    root, con = folder
    got = getattr(queries, name)(spark, root)
    expected = con.execute(reference_sql(name))
    assert got.columns == [d[0] for d in expected.description]
    assert norm_rows(got.collect()) == norm_rows(expected.fetchall())


def test_every_reference_names_a_job():
    assert all(callable(getattr(queries, n, None)) for n in reference_names())
