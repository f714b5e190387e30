"""A stored index of a table's pages: the first and last key of each.

With it a deep page is read by its key range, which the scan filters on, and no
row before it is sorted or counted.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakedesk.operators.paging import DEFAULT_PAGE_SIZE, check_page_args
from lakedesk.session import checkpoint_dir


def pages_of(df: DataFrame, key: str, size: int, first_page: int = 1) -> DataFrame:
    """``page, first_key, last_key, n_rows`` of the rows of ``df`` in the order of ``key``, a unique column.

    Only the keys are sorted, over all tasks; each task's first place comes from the counts of those before it.
    """
    checkpoint_dir(df.sparkSession)
    ordered = df.select(F.col(key).alias("key")).orderBy("key").checkpoint()
    placed = ordered.withColumn("place", F.monotonically_increasing_id()).withColumn("part", F.shiftright("place", 33))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("part").agg(F.min("place").alias("first"), F.count("*").alias("n")) \
        .select("part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    page = F.expr(f"(place + shift) div {size}") + first_page
    return placed.join(starts, "part").groupBy(page.alias("page")).agg(F.min("key").alias("first_key"), F.max("key").alias("last_key"), F.count("*").alias("n_rows"))


def read_index(spark: SparkSession, folder: str) -> DataFrame | None:
    """The index stored in ``folder``; None if there is none."""
    try:
        stored = spark.read.parquet(folder)
    except AnalysisException:  # nothing stored yet
        return None
    # A last page that was not full when it was stored is listed again once rows follow.
    return stored.groupBy("page").agg(F.max_by(F.struct("first_key", "last_key", "n_rows"), "n_rows").alias("p")).select("page", "p.*")


def update_index(df: DataFrame, key: str, folder: str, size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Brings the index of ``df`` in ``folder`` up to date and returns it.

    New rows must have larger keys than the indexed ones.  Only they, and a last page that was not full, are read.
    Pages have ``size`` rows each time.
    """
    check_page_args(1, size)
    spark = df.sparkSession
    known = read_index(spark, folder)
    last = known.orderBy(F.desc("page")).first() if known else None
    if last is None:
        rows, first_page = df, 1
    elif last.n_rows < size:
        rows, first_page = df.where(F.col(key) >= F.lit(last.first_key)), last.page
    else:
        rows, first_page = df.where(F.col(key) > F.lit(last.last_key)), last.page + 1
    pages_of(rows, key, size, first_page).write.parquet(f"{folder}/part={uuid.uuid4().hex}")
    return read_index(spark, folder)


def open_page(df: DataFrame, key: str, index: DataFrame, page: int) -> DataFrame:
    """The rows of one page in key order, read by its key range; none past the last page."""
    check_page_args(page, 1)
    found = index.where(F.col("page") == page).first()
    if found is None:
        return df.limit(0)
    return df.where(F.col(key).between(F.lit(found.first_key), F.lit(found.last_key))).orderBy(key)
