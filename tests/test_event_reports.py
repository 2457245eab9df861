"""Loading events in batches, crediting purchases and product rules, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from itertools import combinations

import pytest

from bizlens.clickstream import attribution, baskets, loading
from bizlens.operators.asof import latest_mark
from bizlens.sources.tables import replace_table, stored_table

START = dt.datetime(2020, 1, 1)
EVENTS = "visit_id string, cookie_id string, page_id int, event_type int, sequence_number int, event_time timestamp_ntz"


def made_up_events(n=300):
    pick = random.Random(3)
    events = [(f"v{k % 40}", f"c{k % 7}", pick.choice([1, 3, 4, 99]), pick.choice([1, 2, 3, 5, 9]), k // 40, START + dt.timedelta(minutes=7 * k)) for k in range(n)]
    return events + pick.choices(events, k=60)


@pytest.fixture(scope="module")
def lookups(spark):
    users = spark.createDataFrame([(1, "c0", START), (1, "c1", START), (2, "c2", START), (2, "c2", START)], "user_id long, cookie_id string, start_date timestamp_ntz")
    pages = spark.createDataFrame([(1, "Home", None, None), (3, "Red", "A", 1), (4, "Blue", "A", 2)], "page_id int, page_name string, product_category string, product_id int")
    return users, pages


def test_any_cut_into_batches_and_any_rerun_give_the_same_table(spark, lookups):
    events = made_up_events()
    results = []
    for cuts in ([len(events)], [100, 101, 250, len(events)]):
        root = tempfile.mkdtemp(prefix="events-")
        batches = [spark.createDataFrame(events[a:b], EVENTS) for a, b in zip([0, *cuts], cuts)]
        for k, batch in enumerate(batches):
            table = loading.load_events(spark, batch, *lookups, f"batch {k}", root)
        results.append(sorted(map(tuple, table.collect()), key=repr))
        for name in ("batch 0", "batch 0 again"):
            assert loading.load_events(spark, batches[0], *lookups, name, root).count() == 300
    assert results[0] == results[1] and len(results[0]) == 300
    first = {r[:2]: r for r in results[0]}["v0", 0]
    assert first[2:4] == ("c0", 1) and all(r[3] is None for r in results[0] if r[2] == "c3")


def test_a_load_that_stops_leaves_the_version_before_it(spark, lookups, monkeypatch):
    events, root = made_up_events(), tempfile.mkdtemp(prefix="events-")
    half, rest = (spark.createDataFrame(x, EVENTS) for x in (events[:150], events[150:]))
    before = loading.load_events(spark, half, *lookups, "half", root).count()

    def stop(*_):
        raise RuntimeError("stopped for this test")

    with monkeypatch.context() as stopping, pytest.raises(RuntimeError):
        stopping.setattr("bizlens.sources.tables.write_new_text", stop)
        loading.load_events(spark, rest, *lookups, "rest", root)
    assert stored_table(spark, loading.EVENT_TABLE, loading.event_schema(), root).count() == before
    assert loading.load_events(spark, rest, *lookups, "rest", root).count() == 300


def test_an_empty_version_is_the_latest(spark):
    root = tempfile.mkdtemp(prefix="tables-")
    rows = spark.createDataFrame([(1,)], "k int")
    replace_table(rows, spark, "t", root)
    replace_table(rows.limit(0), spark, "t", root)
    assert stored_table(spark, "t", rows.schema, root).collect() == []
    assert stored_table(spark, "never stored", rows.schema, root) is None


def test_latest_mark_of_a_busy_key_equals_a_search(spark):
    pick = random.Random(9)
    time = lambda: START + dt.timedelta(minutes=pick.randrange(3000))
    points = [(k, "busy" if k % 5 else f"k{k % 3}", time()) for k in range(400)]
    marks = [("busy" if k % 4 else "k0", time()) for k in range(150)] + [(points[0][1], points[0][2])]
    got = latest_mark(spark.createDataFrame(points, "id int, key string, at timestamp_ntz"), spark.createDataFrame(marks, "key string, seen timestamp_ntz"), "key", "at", "seen")
    want = {k: max((s for key2, s in marks if key2 == key and s <= at), default=None) for k, key, at in points}
    assert {r.id: r.seen for r in got.collect()} == want


def test_purchases_are_credited_across_cookies(spark, lookups):
    at = lambda h: START + dt.timedelta(hours=h)
    events = [
        ("a", "c0", 1, 5, 1, at(1)), ("a", "c0", 3, 1, 2, at(1)),
        ("b", "c1", 13, 3, 1, at(50)), ("b", "c1", 13, 3, 1, at(50)), ("b", "c1", 13, 3, 2, at(51)),  # user 1's other cookie; one event is stored twice
        ("c", "c9", 1, 5, 1, at(2)), ("c", "c9", 13, 3, 2, at(2)),  # nobody's cookie; the click has the purchase's time
        ("d", "c2", 13, 3, 1, at(3)), ("d", "c2", 1, 5, 2, at(4)),  # the click comes later
    ]
    df = spark.createDataFrame(events, EVENTS)
    campaigns = spark.createDataFrame([(1, at(0), at(9)), (2, at(1), at(1)), (3, at(1), at(1))], "campaign_id int, start_date timestamp_ntz, end_date timestamp_ntz")
    got = sorted(map(tuple, attribution.ad_click_attribution(df, lookups[0], campaigns).collect()))
    assert got == [("b", 1, 1, at(50), at(1), 3), ("b", 2, 1, at(51), at(1), 3), ("c", 2, None, at(2), at(2), 1), ("d", 1, 2, at(3), None, None)]
    per_page = attribution.ad_click_attribution_by_page(df, *lookups).collect()
    assert {tuple(r) for r in per_page} == {(3, "Red", 2), (None, None, 1)}


def test_rules_equal_a_count_of_all_subsets(spark):
    pick = random.Random(6)
    held = [frozenset(pick.sample(range(1, 8), pick.randrange(1, 6))) for _ in range(70)]
    df = spark.createDataFrame([(list(b),) for b in held], "items array<int>")
    count = lambda items: sum(set(items) <= b for b in held)
    want = {}
    for size in range(2, 8):
        for items in combinations(range(1, 8), size):
            if 10 * count(items) >= len(held):  # seven baskets of seventy are just enough
                for one in items:
                    given = [x for x in items if x != one]
                    confidence = count(items) / count(given)
                    want[", ".join(map(str, given)), one] = (count(items), count(items) / 70, confidence, confidence / (count([one]) / 70))
    got = {(r[0], r[1]): r[2:] for r in map(tuple, baskets.association_rules(df, 0.1).collect())}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)
    assert baskets.association_rules(df.limit(0)).collect() == []
