"""Large tables are dealt to more tasks the more rows they have, so a task's memory does not grow with them."""

from __future__ import annotations

import pytest

from bizlens.clickstream import jobs as clickstream
from bizlens.clickstream import loading
from bizlens.delivery import jobs as delivery
from bizlens.operators import shares
from bizlens.plans.inspect import plan_text
from bizlens.sources import audit

JOBS = [
    "best_view_to_purchase",
    "category_funnel",
    "funnel_conversion_rates",
    "funnel_leaders",
    "product_funnel",
    "abandonment_leader",
    "top_purchased_products",
    "ad_click_attribution_by_page",
    "category_activity",
    "top_viewed_pages",
    "visit_campaign_overlap",
    "events_by_type",
]


@pytest.mark.parametrize("name", JOBS)
def test_events_fill_more_tasks_the_more_there_are(spark, tables_dir, monkeypatch, name):
    monkeypatch.setattr(clickstream, "replace_table", lambda df, *args, **kwargs: df)
    monkeypatch.setattr(shares, "ROWS_PER_TASK", 1000)
    plan = plan_text(getattr(clickstream, name)(spark, tables_dir))
    dealt = [line for line in plan.splitlines() if "REPARTITION_BY_NUM" in line and "visit_id" in line]
    assert dealt


def test_number_of_tasks_follows_the_rows(spark, monkeypatch):
    monkeypatch.setattr(shares, "ROWS_PER_TASK", 100)
    assert [shares.deal(spark.range(n), "id").rdd.getNumPartitions() for n in (0, 100, 101, 1000)] == [1, 1, 2, 10]


def test_labels_leave_items_where_they_are(spark, tables_dir):
    plan = plan_text(delivery.item_labels(spark, tables_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_audited_values_carry_a_number_for_their_column(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(audit, "stage", lambda df, name: stored.append(df) or df)
    audit.audit(spark, {"a": spark.createDataFrame([(1, "x")], "id int, v string")}, [("a", "id", "a")])
    assert [dict(df.dtypes).get("place") for df in stored] == ["int"]
    assert "table_name" not in stored[0].columns


def test_stored_events_lie_by_visit_in_compact_files(spark, data_root, tmp_path):
    table = loading.load_all_events(spark, f"{data_root}/sf0.001", root=str(tmp_path), batches=1)
    files = table.inputFiles()
    assert files and all(".zstd." in f for f in files)
    for file in files:
        keys = [tuple(r) for r in spark.read.parquet(file).select("visit_id", "sequence_number").collect()]
        assert keys == sorted(keys)
