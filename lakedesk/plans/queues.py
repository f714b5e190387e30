"""Which intake run takes each queued file name, and in what order.

Every upload request ends with an intake run that drains the four work
queues.  A run happens at its request's last push; runs go in time order
(ties: smaller request first).  A push is taken by the first run at or after
it, and within a run each queue is drained last in, first out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakedesk.functions.ranges import range_number


def assign_runs(pushes: DataFrame, parts: int | None = None) -> DataFrame:
    """Each push with ``run_request_id``, the request whose run takes it.

    An as-of match without a global sort: time is cut at quantiles of the push
    times into ``parts`` stretches of about equal size (a burst of pushes is
    split across stretches, not piled into one; the cut points are a few
    values computed once).  Inside a stretch the first run at or after a push
    is found with a window over that stretch only; pushes with no run left in
    their stretch take the first run of a later stretch, found from a table
    with one row per stretch.
    """
    parts = parts or int(pushes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    no_run = F.lit(None).cast("struct<run_at:timestamp,request_id:bigint>")
    runs = (pushes.groupBy("request_id").agg(F.max("pushed_at").alias("run_at"))
            .select(F.col("run_at").alias("t"), F.struct(F.col("run_at"), F.col("request_id")).alias("run"),
                    F.lit(None).cast("long").alias("push_id"), F.lit(None).cast("string").alias("queue")))
    items = pushes.select(F.col("pushed_at").alias("t"), no_run.alias("run"), "push_id", "queue")
    fractions = [i / parts for i in range(1, parts)]
    cuts = sorted(set(pushes.select(F.unix_micros("pushed_at").cast("double").alias("m"))
                      .approxQuantile("m", fractions, 0.001))) if fractions else []
    micros = F.unix_micros(F.col("t"))
    stretch = F.size(F.filter(F.array(*[F.lit(int(c)) for c in cuts]).cast("array<bigint>"),
                              lambda c: c < micros)) if cuts else F.lit(0)
    events = runs.unionByName(items).withColumn("b", stretch)
    # RANGE frame over descending time: everything at or after this instant in the stretch.
    later = Window.partitionBy("b").orderBy(F.col("t").desc()).rangeBetween(Window.unboundedPreceding, 0)
    matched = events.withColumn("next_run", F.min("run").over(later)).where(F.col("push_id").isNotNull())
    # One row per stretch: its first run, and the first run of any later stretch.
    firsts = events.groupBy("b").agg(F.min("run").alias("first"))
    after = Window.orderBy(F.col("b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = firsts.withColumn("carry", F.min("first").over(after)).select("b", "carry")
    taken = (matched.join(carry, "b", "left")
             .select("push_id", "queue", F.col("t").alias("pushed_at"),
                     F.coalesce("next_run", "carry").getField("request_id").alias("run_request_id")))
    return taken


def drain_order(pushes: DataFrame, parts: int | None = None) -> DataFrame:
    """push_id, queue, run_request_id and take_order (1 = first taken in that run and queue).

    One run may take a large share of all pushes (a bulk upload), so pushes are
    numbered within ranges of their time and id; the pushes that the same run
    and queue takes in later ranges are counted and added.
    """
    taken = assign_runs(pushes, parts)
    number = range_number(pushes, ["pushed_at", "push_id"], pushes.count(), parts or 100)
    ranged = taken.withColumn("range", number)
    group = ["run_request_id", "queue"]
    lifo = Window.partitionBy(*group, "range").orderBy(F.col("pushed_at").desc(), F.col("push_id").desc())
    later = Window.partitionBy(*group).orderBy(F.col("range").desc()).rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.groupBy(*group, "range").count().select(*group, "range", F.coalesce(F.sum("count").over(later), F.lit(0)).alias("before"))
    return (ranged.withColumn("place", F.row_number().over(lifo)).join(before, [*group, "range"])
            .select("push_id", "queue", "run_request_id", (F.col("place") + F.col("before")).cast("int").alias("take_order")))
