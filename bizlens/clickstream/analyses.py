"""Clickstream analyses: visits, product funnels and campaign cohorts.

Inputs:

* ``events``: one row per event of a visit (``visit_id``, ``cookie_id``,
  ``page_id``, ``event_type``, ``sequence_number``, ``event_time``). An event
  stored twice (same visit and sequence number) is one event.
* ``users``: cookies and their owners; a cookie may be stored twice.
* ``pages``: the page hierarchy, with product pages carrying a product id.
* ``campaigns``: named campaigns with inclusive start and end timestamps.

Event types are 1 page view, 2 add to cart, 3 purchase, 4 ad impression and
5 ad click. A visit purchases when any of its events is a purchase, at any
position, and a cart add counts as bought when its visit purchases.

Plan shape: counts need each event once. Events are shuffled by visit a single
time; copies are dropped and visits summed up within that partitioning, since
a visit has few events. Flags and minimums per visit (purchased, clicked,
start) do not change under copies, so they are partial aggregates over the
raw events. The page lookup is joined plainly: the planner broadcasts it from
its measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.functions.numeric import percent, round_mean
from bizlens.operators.joins import range_join
from bizlens.operators.select import top_k
from bizlens.operators.shares import deal, tasks_for

PAGE_VIEW, CART_ADD, PURCHASE, IMPRESSION, CLICK = 1, 2, 3, 4, 5
CHECKOUT_PAGE = 12

# Display names of the five event types, by type number.
EVENT_NAMES = {1: "Page View", 2: "Add to Cart", 3: "Purchase", 4: "Ad Impression", 5: "Ad Click"}


def _is(event_type: int):
    return F.col("event_type") == event_type


def distinct_events(events: DataFrame, *columns: str, tasks: int | None = None) -> DataFrame:
    """Events with copies (same visit and sequence number) kept once, with ``columns``.

    The rows are partitioned by visit, so what follows per visit needs no
    other shuffle; they fill more tasks the more events there are. Copies are
    equal in all columns, which makes every column a grouping key of a hash
    aggregate; only these columns are read.
    """
    return deal(events.select("visit_id", "sequence_number", *columns), "visit_id", tasks=tasks).distinct()


def distinct_users(users: DataFrame) -> DataFrame:
    """Users with repeated cookie rows kept once."""
    return users.dropDuplicates(["cookie_id"])


def visit_flags(events: DataFrame, checkout_page: int = CHECKOUT_PAGE) -> DataFrame:
    """Per visit: its start, and whether it purchased and viewed checkout.

    Minimums and "any" flags do not change when an event is stored twice, so
    these read the raw events: one partially aggregated shuffle per visit,
    without the deduplication shuffle of every event.
    """
    return events.groupBy("visit_id").agg(
        F.min("event_time").alias("visit_start_time"),
        F.bool_or(_is(PURCHASE)).alias("purchased"),
        F.bool_or(_is(PAGE_VIEW) & (F.col("page_id") == checkout_page)).alias("checkout"),
    )


def user_count(users: DataFrame) -> DataFrame:
    """Distinct users: ``total_users``."""
    return users.agg(F.count_distinct("user_id").alias("total_users"))


def cookies_per_user(users: DataFrame) -> DataFrame:
    """Mean distinct cookies per user, 2 dp: ``average_cookies``."""
    per_user = users.groupBy("user_id").agg(F.count_distinct("cookie_id").alias("n"))
    return per_user.agg(
        round_mean(F.sum("n"), F.count("*"), scale=2, precision=10).alias("average_cookies")
    )


def monthly_visits(events: DataFrame) -> DataFrame:
    """Visits per calendar month of their first event: ``month``, ``visits``."""
    starts = visit_flags(events)
    return starts.groupBy(F.trunc(F.to_date("visit_start_time"), "month").alias("month")).agg(
        F.count("*").alias("visits")
    )


def events_by_type(events: DataFrame) -> DataFrame:
    """Events per named type: ``event_name``, ``number_events``."""
    names = F.create_map(*[x for k, v in EVENT_NAMES.items() for x in (F.lit(k), F.lit(v))])
    counts = (
        distinct_events(events.filter(F.col("event_type").isin(list(EVENT_NAMES))), "event_type")
        .groupBy("event_type")
        .agg(F.count("*").alias("number_events"))
    )
    return counts.select(names[F.col("event_type")].alias("event_name"), "number_events")


def purchase_visit_rate(events: DataFrame) -> DataFrame:
    """Share of visits with a purchase, 2 dp: ``percentage_purchase_visits``."""
    flags = visit_flags(events)
    return flags.agg(
        percent(F.count_if("purchased"), F.count("*")).alias("percentage_purchase_visits")
    )


def checkout_abandonment(events: DataFrame, checkout_page: int = CHECKOUT_PAGE) -> DataFrame:
    """Among visits viewing checkout, the share without a purchase.

    Column ``percentage_checkout_without_purchase``, 2 dp.
    """
    checkout = visit_flags(events, checkout_page).filter("checkout")
    return checkout.agg(
        percent(F.count_if(~F.col("purchased")), F.count("*")).alias(
            "percentage_checkout_without_purchase"
        )
    )


def page_counts(events: DataFrame) -> DataFrame:
    """Per page: ``views`` and ``cart_adds`` of the distinct events."""
    wanted = events.filter(F.col("event_type").isin(PAGE_VIEW, CART_ADD))
    return distinct_events(wanted, "page_id", "event_type").groupBy("page_id").agg(
        F.count_if(_is(PAGE_VIEW)).alias("views"),
        F.count_if(_is(CART_ADD)).alias("cart_adds"),
    )


def top_viewed_pages(events: DataFrame, pages: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most viewed pages of the hierarchy, unviewed ones included: ``page_name``, ``views``."""
    lookup = pages.select("page_id", "page_name")
    views = lookup.join(page_counts(events), "page_id", "left").withColumn("views", F.coalesce("views", F.lit(0)))
    best = top_k(views, [F.col("views").desc(), F.col("page_id").asc()], k)
    return best.select("page_name", "views")


def category_activity(events: DataFrame, pages: DataFrame) -> DataFrame:
    """Views and cart adds per product category, zeros kept."""
    lookup = pages.filter(F.col("product_category").isNotNull()).select("page_id", "product_category")
    counts = lookup.join(page_counts(events), "page_id", "left")
    return counts.groupBy("product_category").agg(
        F.coalesce(F.sum("views"), F.lit(0)).cast("bigint").alias("views"),
        F.coalesce(F.sum("cart_adds"), F.lit(0)).cast("bigint").alias("cart_adds"),
    )


def product_funnel(events: DataFrame, pages: DataFrame) -> DataFrame:
    """Per product page: views, cart adds, and cart adds bought or abandoned.

    Columns ``page_id``, ``product``, ``views``, ``carted``, ``abandoned``,
    ``purchases``; every product page appears, zeros allowed. The visit flag
    is computed over all of a visit's events before any page is dropped.
    """
    products = pages.filter(F.col("product_id").isNotNull()).select("page_id", "page_name")
    told = distinct_events(events.filter(F.col("event_type").isin(PAGE_VIEW, CART_ADD, PURCHASE)), "page_id", "event_type")
    per_visit_page = told.groupBy("visit_id", "page_id").agg(
        F.count_if(_is(PAGE_VIEW)).alias("v"), F.count_if(_is(CART_ADD)).alias("n"), F.bool_or(_is(PURCHASE)).alias("p")
    )
    bought = F.bool_or("p").over(Window.partitionBy("visit_id"))
    per_page = per_visit_page.withColumn("bought", bought).groupBy("page_id").agg(
        F.sum("v").alias("views"),
        F.sum("n").alias("carted"),
        F.sum(F.when(F.col("bought"), F.col("n")).otherwise(0)).alias("purchases"),
    )
    out = products.join(per_page, "page_id", "left")
    zero = F.lit(0).cast("bigint")
    carted = F.coalesce(F.col("carted"), zero).cast("bigint")
    purchases = F.coalesce(F.col("purchases"), zero).cast("bigint")
    return out.select(
        "page_id",
        F.col("page_name").alias("product"),
        F.coalesce(F.col("views"), zero).alias("views"),
        carted.alias("carted"),
        (carted - purchases).alias("abandoned"),
        purchases.alias("purchases"),
    )


def category_funnel(funnel: DataFrame, pages: DataFrame) -> DataFrame:
    """The product funnel summed per product category (joined on page name)."""
    lookup = pages.filter(F.col("product_category").isNotNull()).select(
            F.col("page_name").alias("product"), "product_category"
        )
    return (
        funnel.join(lookup, "product")
        .groupBy("product_category")
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("views", "carted", "abandoned", "purchases")])
    )


def top_purchased_products(funnel: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` products with most cart adds in purchasing visits."""
    best = top_k(funnel, [F.col("purchases").desc(), F.col("page_id").asc()], k)
    return best.select("product", "purchases")


def funnel_leaders(funnel: DataFrame) -> DataFrame:
    """Products leading on views, cart adds, purchases and abandoned carts; ties to lower page id."""

    def leader(measure: str, name: str):
        return F.min_by(F.col("product"), F.struct(-F.col(measure), F.col("page_id"))).alias(name)

    return funnel.agg(
        leader("views", "most_views"),
        leader("carted", "most_carted"),
        leader("purchases", "most_purchased"),
        leader("abandoned", "most_abandoned"),
    )


def _fine_ratio(num, den):
    """``num / den`` as DECIMAL(38,18); NULL when ``den`` is 0."""
    d = F.when(den != 0, den)
    return num.cast("decimal(20,0)") / d.cast("decimal(20,0)")


def best_view_to_purchase(funnel: DataFrame) -> DataFrame:
    """Product with the highest purchases / (views + carted), 2 dp percentage."""
    seen = funnel.filter((F.col("views") + F.col("carted")) > 0)
    ratio = F.col("purchases").cast("double") / (F.col("views") + F.col("carted"))
    best = seen.agg(
        F.min_by(
            F.struct("product", "purchases", "views", "carted"), F.struct(-ratio, F.col("page_id"))
        ).alias("b")
    )
    return best.filter(F.col("b").isNotNull()).select(
        F.col("b.product").alias("product"),
        percent(F.col("b.purchases"), F.col("b.views") + F.col("b.carted")).alias(
            "view_purchase_percentage"
        ),
    )


def funnel_conversion_rates(funnel: DataFrame) -> DataFrame:
    """Unweighted means over products of view-to-cart and cart-to-purchase rates, 2 dp."""
    seen = F.col("views") + F.col("carted")
    v2c = F.when(seen > 0, _fine_ratio(F.col("carted") * 100, seen))
    c2p = F.when(F.col("carted") > 0, _fine_ratio(F.col("purchases") * 100, F.col("carted")))
    return funnel.agg(
        F.round(F.sum(v2c) / F.count(v2c).cast("decimal(20,0)"), 2)
        .cast("decimal(5,2)")
        .alias("average_view_to_cart"),
        F.round(F.sum(c2p) / F.count(c2p).cast("decimal(20,0)"), 2)
        .cast("decimal(5,2)")
        .alias("average_cart_to_purchase"),
    )


def visit_rollup(events: DataFrame, pages: DataFrame) -> DataFrame:
    """One row per visit with its counts, start, cookie and ordered cart.

    ``cart_products`` joins the page names of the cart adds in sequence
    order, NULL without cart adds.
    """
    names = pages.select("page_id", "page_name")
    ev = distinct_events(events, "cookie_id", "page_id", "event_type", "event_time").join(names, "page_id", "left")
    return ev.groupBy("visit_id").agg(
        F.min("cookie_id").alias("cookie_id"),
        F.min("event_time").alias("visit_start_time"),
        F.count_if(_is(PAGE_VIEW)).alias("page_views"),
        F.count_if(_is(CART_ADD)).alias("cart_adds"),
        F.max(_is(PURCHASE).cast("int")).alias("purchase"),
        F.count_if(_is(IMPRESSION)).alias("impression"),
        F.count_if(_is(CLICK)).alias("click"),
        F.expr(
            "listagg(CASE WHEN event_type = 2 THEN page_name END, ', ') "
            "WITHIN GROUP (ORDER BY sequence_number)"
        ).alias("cart_products"),
    )


def event_span(events: DataFrame) -> DataFrame:
    """First and last event time in one row; visits start within it."""
    return events.agg(F.min("event_time"), F.max("event_time"))


def with_campaigns(visits: DataFrame, campaigns: DataFrame, span: DataFrame | None) -> DataFrame:
    """Each visit once per campaign that was running at its start, or once with a NULL campaign."""
    iv = campaigns.select("campaign_name", F.col("start_date").alias("_c_start"), F.col("end_date").alias("_c_end"))
    return range_join(visits, iv, "visit_start_time", "_c_start", "_c_end", how="left", span=span)


def attach_owner_and_campaign(
    visits: DataFrame, users: DataFrame, campaigns: DataFrame, span: DataFrame | None = None
) -> DataFrame:
    """Add the cookie's owner and every campaign whose inclusive range holds the visit start.

    A visit outside every campaign keeps one row with a NULL campaign name.
    """
    owners = distinct_users(users).select("cookie_id", "user_id")
    matched = with_campaigns(visits.join(owners, "cookie_id", "left"), campaigns, span)
    return matched.select(
        "user_id",
        "visit_id",
        "visit_start_time",
        "page_views",
        "cart_adds",
        "purchase",
        "campaign_name",
        "impression",
        "click",
        "cart_products",
    )


def visit_summary(events: DataFrame, users: DataFrame, pages: DataFrame, campaigns: DataFrame) -> DataFrame:
    """One row per visit and matching campaign (NULL campaign when none).

    Columns ``user_id``, ``visit_id``, ``visit_start_time``, ``page_views``,
    ``cart_adds``, ``purchase`` (0/1), ``campaign_name``, ``impression``,
    ``click``, ``cart_products``.
    """
    return attach_owner_and_campaign(visit_rollup(events, pages), users, campaigns, event_span(events))


def exposed_visits(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """The rows of the visit summary with only whether a visit purchased, clicked and saw an ad.

    These flags are the same with and without copies of events.
    """
    flag = lambda event_type, name: F.max(_is(event_type).cast("int")).alias(name)
    visits = events.groupBy("visit_id").agg(
        F.min("event_time").alias("visit_start_time"), flag(PURCHASE, "purchase"), flag(IMPRESSION, "impression"), flag(CLICK, "click")
    )
    return with_campaigns(visits, campaigns, event_span(events))


def campaign_overlap(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Visits that a campaign's start or end divides, with the share of events inside each campaign.

    One row per such visit and campaign that holds any of its events:
    ``events``, ``events_inside`` and ``percentage_inside``.
    """
    tasks = tasks_for(events)
    own = distinct_events(events, "event_time", tasks=tasks)
    iv = campaigns.select("campaign_id", "campaign_name", F.col("start_date").alias("_s"), F.col("end_date").alias("_e"))
    held = range_join(own, iv, "event_time", "_s", "_e", how="left", span=event_span(events))
    counts = held.groupBy("visit_id", "campaign_id", "campaign_name").agg(F.count("*").alias("events_inside"))
    sizes = distinct_events(events, tasks=tasks).groupBy("visit_id").agg(F.count("*").alias("events"))
    both = counts.where("campaign_id IS NOT NULL").join(sizes, "visit_id")
    divided = F.max(F.col("events_inside") < F.col("events")).over(Window.partitionBy("visit_id"))
    return both.withColumn("_divided", divided).where("_divided").select(
        "visit_id", "campaign_id", "campaign_name", "events", "events_inside", percent(F.col("events_inside"), F.col("events")).alias("percentage_inside")
    )


def _flag_text(cond):
    return F.when(cond, F.lit("True")).otherwise(F.lit("False"))


def impression_cohorts(visits: DataFrame) -> DataFrame:
    """Per campaign, visits with and without an ad impression compared."""
    groups = visits.groupBy(
        "campaign_name", _flag_text(F.col("impression") > 0).alias("has_impressions")
    )

    def avg2(c):
        return round_mean(F.sum(c), F.count("*"), scale=2, precision=10).alias(f"avg_{c}")

    return groups.agg(
        F.count("*").alias("visitors"),
        avg2("page_views"),
        avg2("cart_adds"),
        F.sum("purchase").cast("bigint").alias("purchases"),
        round_mean(F.sum("impression"), F.count("*"), scale=2, precision=10).alias("avg_impressions"),
        round_mean(F.sum("click"), F.count("*"), scale=2, precision=10).alias("avg_clicks"),
    ).select(
        "campaign_name",
        "has_impressions",
        "visitors",
        "avg_page_views",
        "avg_cart_adds",
        "purchases",
        "avg_impressions",
        "avg_clicks",
    )


def click_cohorts(spark: SparkSession, visits: DataFrame) -> DataFrame:
    """Purchase rate with and without an ad click; both cohorts always present."""
    counts = visits.groupBy(_flag_text(F.col("click") > 0).alias("has_clicked")).agg(
        F.count("*").alias("visitors"), F.sum("purchase").cast("bigint").alias("purchases")
    )
    spine = spark.createDataFrame([("True",), ("False",)], "has_clicked string")
    out = spine.join(counts, "has_clicked", "left")
    visitors = F.coalesce(F.col("visitors"), F.lit(0).cast("bigint"))
    purchases = F.coalesce(F.col("purchases"), F.lit(0).cast("bigint"))
    return out.select(
        "has_clicked",
        visitors.alias("visitors"),
        purchases.alias("purchases"),
        percent(purchases, visitors).alias("purchase_rate"),
    )


def exposure_uplift(visits: DataFrame) -> DataFrame:
    """Purchase rate by whether a visit clicked an ad and whether it saw one."""
    return visits.groupBy(
        (F.col("click") > 0).alias("clicked"), (F.col("impression") > 0).alias("impressioned")
    ).agg(
        F.count("*").alias("visitors"),
        F.sum("purchase").cast("bigint").alias("purchases"),
        percent(F.sum("purchase"), F.count("*")).alias("purchase_rate"),
    )


def product_analytics_keyed(funnel: DataFrame) -> DataFrame:
    """The stored funnel table layout (without the page id used for tie-breaks)."""
    return funnel.select("product", "views", "carted", "abandoned", "purchases")



def click_uplift(visits: DataFrame) -> DataFrame:
    """Purchase rate of visits with and without an ad click, keyed by a boolean; cohorts present only."""
    return visits.groupBy((F.col("click") > 0).alias("clicked")).agg(
        F.count("*").alias("visitors"),
        F.sum("purchase").cast("bigint").alias("purchases"),
        percent(F.sum("purchase"), F.count("*")).alias("purchase_rate"),
    )


def cookie_start_months(users: DataFrame) -> DataFrame:
    """New cookies per calendar month of their first sighting: ``month``, ``cookies``."""
    first_seen = distinct_users(users).select(F.trunc(F.to_date("start_date"), "month").alias("month"))
    return first_seen.groupBy("month").agg(F.count("*").alias("cookies"))


def abandonment_leader(funnel: DataFrame) -> DataFrame:
    """The product whose cart adds are most often abandoned, relative to its cart adds.

    Products without cart adds are left out; ties go to the lower page id.
    ``abandon_percentage`` is 100 * abandoned / carted, 2 dp.
    """
    carted = funnel.filter(F.col("carted") > 0)
    ratio = F.col("abandoned").cast("double") / F.col("carted")
    best = carted.agg(
        F.min_by(F.struct("product", "abandoned", "carted"), F.struct(-ratio, F.col("page_id"))).alias("b")
    )
    return best.filter(F.col("b").isNotNull()).select(
        F.col("b.product").alias("product"),
        percent(F.col("b.abandoned"), F.col("b.carted")).alias("abandon_percentage"),
    )
