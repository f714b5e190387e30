"""What moves between tasks: previews of a large lake must not shuffle whole files."""

import re

import pytest

from conftest import data_dir
from lakedesk.plans import intake, jobs
from lakedesk.sources.lake import landing_files, read_landing_log

SMALL_RESULTS = ["csv_view_page", "csv_preview_page", "csv_header_check", "json_preview_page", "text_lines_page", "doc_page_range",
                 "file_preview_page", "search_files", "text_snippet", "line_count", "text_decode", "file_inventory"]


def plan_of(frame):
    mode = frame.sparkSession.sparkContext._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return frame._jdf.queryExecution().explainString(mode)


def test_csv_texts_are_split_once(spark):
    files = spark.createDataFrame([(1, bytearray(b"h\n\n \nx,y\r\n\nz"))], "landing_id bigint, content binary").repartition(1)
    rows = intake.parse_landings(files, "csv")
    assert [r.Title for r in rows.collect()] == ["x", "z"]
    assert re.search(r"Arguments: explode\((.*?)\), \[landing_id", plan_of(rows), re.S).group(1).count("split(") == 1


def test_queued_files_move_once_between_tasks(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lake = read_landing_log(spark, data_dir("sf0.001") + "/lake_files.parquet")
        wanted = lake.select("landing_id").distinct().withColumn("queue", lake.landing_id.cast("string"))
        files = landing_files(lake, only=wanted)
        moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*?)\]\n", plan_of(files))
        assert all(r.queue == str(r.landing_id) for r in files.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len([columns for columns in moved if "content#" in columns]) == 1


@pytest.mark.parametrize("name", SMALL_RESULTS)
def test_no_file_bytes_between_tasks(spark, name):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        frame = getattr(jobs, name)(spark, data_dir("sf0.001"))
        mode = spark.sparkContext._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
        plan = frame._jdf.queryExecution().explainString(mode)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*?)\]\n", plan)
    whole = {"content", "text"} - set(frame.columns)  # a page may be called content in the result
    assert moved and not [columns for columns in moved if whole & set(re.findall(r"(\w+)#", columns))]
