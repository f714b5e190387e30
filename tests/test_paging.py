"""Paging laws: pages partition the table in order; stored positions have no gaps."""

import pytest

from conftest import data_dir
from lakedesk.plans import jobs


def test_queue_drain_is_the_same_for_any_partitioning(spark):
    from lakedesk.plans import queues
    pushes = jobs.table(spark, data_dir("sf0.01"), "queue_pushes")
    results = [sorted(tuple(r) for r in queues.drain_order(pushes, parts).collect()) for parts in (1, 3, 50)]
    assert results[0] == results[1] == results[2]
