"""Catalog lookups over describe output made up for the tests."""

import threading

from lakedesk.operators import catalog


def test_columns_are_counted_up_to_the_blank_line(spark):
    lines = [("#id", "bigint"), ("Location", "string"), ("name", "string"), ("", ""), ("# Partitioning", ""), ("", ""),
             ("# Detailed Table Information", ""), ("Type", "MANAGED"), ("Location", "/warehouse/t"), ("Owner", "ann")]
    details = spark.createDataFrame([("c.db.t", i, *line, None) for i, line in enumerate(lines, 1)],
                                    "table_name string, row_no int, col_name string, data_type string, comment string")
    assert [tuple(row) for row in catalog.table_catalog_summary(details).collect()] == [("c.db.t", 3, "MANAGED", None, "ann")]
    assert [tuple(row) for row in catalog.table_location(details).collect()] == [("c.db.t", "/warehouse/t")]


def test_tables_are_registered_side_by_side(spark):
    both = threading.Barrier(2, timeout=20)

    class Session:
        """Ends a table's creation only while another one runs."""

        def sql(self, statement):
            if statement.startswith("CREATE TABLE"):
                both.wait()

    plan = spark.createDataFrame([(f"spark_catalog.db.t{i}", "/t", "registered", None) for i in range(4)],
                                 "target string, location string, status string, provider string")
    assert sorted(catalog.apply_registrations(Session(), plan)) == [(f"spark_catalog.db.t{i}", "created") for i in range(4)]
