"""Browse jobs equal their reference SQL run by DuckDB over the same tables."""

import glob
import os

import pytest

from compare import diff, duck_connection, duck_rows, spark_rows
from conftest import data_dir
from lakedesk.operators import catalog
from lakedesk.plans import jobs, stored

HERE = os.path.dirname(os.path.abspath(__file__))
SQL_FILES = sorted(glob.glob(os.path.join(HERE, "..", "lakedesk", "*", "*.sql")))


def job_for(name):
    if name == "register_table":
        return lambda spark, d: catalog.registration_plan(jobs.table(spark, d, "table_details")).drop("provider")
    return getattr(jobs, name, None) or getattr(stored, name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("sql_file", SQL_FILES, ids=lambda p: os.path.basename(p)[:-4])
def test_job_equals_reference_sql(spark, scale, sql_file):
    name = os.path.basename(sql_file)[: -len(".sql")]
    folder = data_dir(scale)
    df = job_for(name)(spark, folder)
    with open(sql_file, encoding="utf-8") as fh:
        cols, expected = duck_rows(duck_connection(folder), fh.read())
    got = spark_rows(df)
    assert list(df.columns) == list(cols)
    assert got == expected, diff(got, expected)
