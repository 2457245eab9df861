"""Laws the results obey on the test tables, and independence from input partitioning."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from bizlens.clickstream import analyses as click
from bizlens.ledger import analyses as ledger
from bizlens.sources.tables import read_table
from bizlens.subscriptions import analyses as subs
from bizlens.weekly import analyses as weekly


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_funnel_laws(spark, tables_dir):
    events = read_table(spark, tables_dir, "web_events")
    pages = read_table(spark, tables_dir, "page_hierarchy")
    funnel = click.product_funnel(events, pages)
    rows = funnel.collect()
    assert all(r.carted == r.abandoned + r.purchases for r in rows)
    totals = [sum(getattr(r, c) for r in rows) for c in ("views", "carted", "abandoned", "purchases")]
    cats = click.category_funnel(funnel, pages).collect()
    assert totals == [sum(getattr(r, c) for r in cats) for c in ("views", "carted", "abandoned", "purchases")]
    distinct = events.dropDuplicates(["visit_id", "sequence_number"]).join(
        pages.filter(F.col("product_id").isNotNull()), "page_id", "left_semi"
    )
    assert totals[0] == distinct.filter("event_type = 1").count()
    assert totals[1] == distinct.filter("event_type = 2").count()


def test_shares_sum_to_a_hundred(spark, tables_dir):
    clean = weekly.clean_weekly_sales(read_table(spark, tables_dir, "weekly_sales"))
    shares = weekly.platform_monthly_share(clean).groupBy("month_number").agg(F.sum("percentage_sales").alias("s"))
    for r in shares.collect():
        assert abs(r.s - Decimal(100)) <= Decimal("0.01") * 2


def test_last_balance_is_the_signed_total(spark, tables_dir):
    txns = read_table(spark, tables_dir, "customer_transactions")
    balances = ledger.running_balance(txns)
    last = balances.groupBy("customer_id").agg(F.max_by("balance", "month_end").alias("b"))
    totals = txns.groupBy("customer_id").agg(F.sum(ledger.signed_amount()).alias("t"))
    mismatched = last.join(totals, "customer_id").filter(F.col("b") != F.col("t"))
    assert mismatched.count() == 0


def test_results_do_not_depend_on_partitioning(spark, tables_dir):
    events = read_table(spark, tables_dir, "web_events")
    pages = read_table(spark, tables_dir, "page_hierarchy")
    users = read_table(spark, tables_dir, "web_users")
    campaigns = read_table(spark, tables_dir, "campaign_identifier")
    sub_rows = read_table(spark, tables_dir, "subscriptions")
    reshuffled = events.repartition(13, "cookie_id")
    assert _rows(click.product_funnel(events, pages)) == _rows(click.product_funnel(reshuffled, pages))
    assert _rows(click.visit_summary(events, users, pages, campaigns)) == _rows(
        click.visit_summary(reshuffled, users.repartition(3), pages, campaigns)
    )
    assert _rows(subs.payment_schedule(sub_rows)) == _rows(subs.payment_schedule(sub_rows.repartition(11)))
