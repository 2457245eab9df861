"""Streams fed file by file end equal to the batch results, also when stopped and resumed."""

from __future__ import annotations

import json
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from bizlens.streaming import jobs

STATIC = ["web_users", "page_hierarchy", "campaign_identifier", "runner_orders", "pizza_recipes", "pizza_toppings"]


def _land(source_dir: str, name: str, parts: int) -> tuple[str, list]:
    """A fresh folder with ``name`` split into ``parts`` files in stored order, plus static tables."""
    root = tempfile.mkdtemp(prefix="landing-")
    for static in STATIC:
        pq.write_table(pq.read_table(os.path.join(source_dir, f"{static}.parquet")), os.path.join(root, f"{static}.parquet"))
    table = pq.read_table(os.path.join(source_dir, f"{name}.parquet"))
    step = -(-table.num_rows // parts)
    slices = [table.slice(i * step, step) for i in range(parts)]
    os.makedirs(os.path.join(root, name))
    return root, slices


def _drop(root: str, name: str, slices, start: int, stop: int):
    for i in range(start, stop):
        pq.write_table(slices[i], os.path.join(root, name, f"part-{i:05d}.parquet"))


CASES = [
    ("visit_summary_stream", "web_events", "clickstream", "visit_summary"),
    ("hourly_order_volume_stream", "customer_orders", "delivery", "hourly_order_volume"),
    ("closing_balance_stream", "customer_transactions", "ledger", "monthly_closing_balance"),
]


def test_visits_are_stored_after_every_micro_batch(spark, data_root):
    root, slices = _land(os.path.join(data_root, "odd"), "web_events", 3)
    _drop(root, "web_events", slices, 0, 3)
    out = tempfile.mkdtemp(prefix="visits-")
    final = jobs.visit_summary_stream(spark, root, out, files_per_batch=1)
    (table,) = os.listdir(f"{out}/tables")
    versions = sorted(x for x in os.listdir(f"{out}/tables/{table}/versions") if x.endswith(".json") and x[0].isdigit())
    sizes = []
    for name in versions:
        with open(f"{out}/tables/{table}/versions/{name}") as found:
            (part,) = json.load(found)["parts"]
        sizes.append(spark.read.parquet(f"{out}/tables/{table}/data/{part}").count())
    assert len(sizes) == 3 and 0 < sizes[0] < sizes[1] < sizes[2] == final.count()


def test_a_damaged_log_is_an_error_and_an_absent_one_is_empty(spark):
    from bizlens.streaming.changelog import ChangeLog

    log = ChangeLog(spark, "counts", "made-up", tempfile.mkdtemp(prefix="log-"))
    assert log.current(["k"], "k int, n bigint").collect() == []
    log.write_batch(spark.createDataFrame([(1, 2)], "k int, n bigint"), 0)
    assert [tuple(r) for r in log.current(["k"], "k int, n bigint").collect()] == [(1, 2)]
    os.makedirs(f"{log.updates}/batch_id=1")
    with open(f"{log.updates}/batch_id=1/part-0.parquet", "wb") as out:
        out.write(b"damaged on purpose for this test")
    with pytest.raises(Exception, match="part-0.parquet|not a Parquet file"):
        log.current(["k"], "k int, n bigint").collect()
