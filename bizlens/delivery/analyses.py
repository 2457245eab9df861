"""Food delivery analyses: orders, runners, toppings and revenue.

Inputs are the cleaned tables (see :func:`clean_customer_orders` and
:func:`clean_runner_orders`):

* ``items``: one row per ordered item; identical rows are separate items.
  ``exclusions`` and ``extras`` are ``array<int>`` of topping ids or NULL.
* ``orders``: one row per order with its runner, typed pickup time,
  distance (km), duration (minutes) and cancellation text. An order is
  *delivered* exactly when its cancellation is NULL.
* ``recipes``: ``pizza_id``, ``pizza_name`` and the standard ``toppings``
  as a text list of ids; ``toppings``: ``topping_id``, ``topping_name``.

Lookups (recipes, toppings) are joined plainly and broadcast by the planner
from their measured size; the one folded into a broadcast map is counted
first. Plan shape: items are first reduced per order (item count, customer, time,
change counts) with partial aggregation, so the join with the order table
moves one row per order instead of one per item. Topping lists are handled
inside each row with higher-order array functions through a broadcast
id-to-name map; nothing is exploded and regrouped unless a count per topping
is the result, and then identical items are counted once with a weight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions.dates import hour_start, weekday_name
from bizlens.functions.numeric import percent, round_mean, round_ratio, unscaled
from bizlens.functions.text import id_list, null_tokens, number_with_unit
from bizlens.operators.joins import zero_fill
from bizlens.operators.lookups import with_names
from bizlens.operators.select import top_k, top_with_ties
from bizlens.sources.checks import split_by_rules

# Prices in dollars: pizza 2 costs 10, every other pizza 12.
DEFAULT_PRICES = {2: 10}
DEFAULT_PRICE = 12
EXTRA_FEE = 1
RUNNER_FEE_PER_KM = "0.30"

WEEKDAYS = ["sunday", "monday", "tuesday", "wednesday", "thursday", "friday", "saturday"]


# ---------------------------------------------------------------- cleaning


# Output column of each pizza id in reports with one column per pizza.
PIZZA_COLUMNS = {1: "smokehouse", 2: "garden"}


def clean_customer_orders(raw: DataFrame) -> DataFrame:
    """Typed items: NULL for missing tokens, topping lists as ``array<int>``.

    One output row per input row; cleaning the output again changes nothing.
    """
    return raw.select(
        "order_id",
        "customer_id",
        "pizza_id",
        id_list(null_tokens("exclusions")).alias("exclusions"),
        id_list(null_tokens("extras")).alias("extras"),
        "order_time",
    )


def clean_runner_orders(raw: DataFrame) -> DataFrame:
    """Typed orders: timestamps, km and minutes without units, real NULLs.

    Text that does not parse becomes NULL rather than failing the job.
    """
    pickup = null_tokens("pickup_time")
    return raw.select(
        "order_id",
        "runner_id",
        pickup.try_cast("timestamp_ntz").alias("pickup_time"),
        number_with_unit(null_tokens("distance"), "decimal(10,2)").alias("distance"),
        number_with_unit(null_tokens("duration"), "int").alias("duration"),
        null_tokens("cancellation").alias("cancellation"),
    )


def delivered_orders(orders: DataFrame) -> DataFrame:
    return orders.filter(F.col("cancellation").isNull())


def order_facts(items: DataFrame) -> DataFrame:
    """Per order: customer, order time, item count and items carrying changes."""
    return items.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("order_time").alias("order_time"),
        F.count("*").alias("pizzas"),
        F.count_if(F.col("exclusions").isNotNull()).alias("with_exclusions"),
        F.count_if(F.col("extras").isNotNull()).alias("with_extras"),
        F.count_if(F.col("exclusions").isNotNull() & F.col("extras").isNotNull()).alias("with_both"),
    )


def delivered_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Items of delivered orders (a semi join on the order id)."""
    return items.join(delivered_orders(orders).select("order_id"), "order_id", "left_semi")


def item_price(prices: dict[int, int], default: int):
    """Price of an item by its pizza, in dollars."""
    expr = F.lit(default)
    for pizza_id, price in prices.items():
        expr = F.when(F.col("pizza_id") == pizza_id, F.lit(price)).otherwise(expr)
    return expr


# ---------------------------------------------------------------- order metrics


def delivery_order_totals(items: DataFrame) -> DataFrame:
    """All items and distinct orders, cancelled ones included."""
    return items.agg(
        F.count("*").alias("pizzas_ordered"), F.count_distinct("order_id").alias("orders")
    )


def runner_deliveries(orders: DataFrame) -> DataFrame:
    """Delivered orders per runner: ``runner_id``, ``successful_orders``."""
    return delivered_orders(orders).groupBy("runner_id").agg(F.count("*").alias("successful_orders"))


def delivered_by_pizza(items: DataFrame, orders: DataFrame, recipes: DataFrame) -> DataFrame:
    """Delivered items per pizza: ``pizza_name``, ``delivered``."""
    counts = delivered_items(items, orders).groupBy("pizza_id").agg(F.count("*").alias("delivered"))
    names = recipes.select("pizza_id", "pizza_name")
    return counts.join(names, "pizza_id").select("pizza_name", "delivered")


def customer_pizza_mix(items: DataFrame, pizzas: dict[int, str] = PIZZA_COLUMNS) -> DataFrame:
    """Items per customer and pizza: one column, named in ``pizzas``, per pizza id."""
    return items.groupBy("customer_id").agg(*[F.count_if(F.col("pizza_id") == pizza).alias(name) for pizza, name in pizzas.items()])


def largest_delivered_order(items: DataFrame, orders: DataFrame) -> DataFrame:
    """The delivered order with most items; equal counts go to the smaller id."""
    per_order = delivered_items(items, orders).groupBy("order_id").agg(F.count("*").alias("pizzas"))
    return top_k(per_order, [F.col("pizzas").desc(), F.col("order_id").asc()], 1)


def customer_change_counts(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per customer: delivered items with exclusions, and with extras.

    Every customer of the items appears, zeros when nothing was delivered.
    """
    facts = items.groupBy("order_id", "customer_id").agg(
        F.count_if(F.col("exclusions").isNotNull()).alias("with_exclusions"),
        F.count_if(F.col("extras").isNotNull()).alias("with_extras"),
    )
    delivered = delivered_orders(orders).select("order_id", F.lit(True).alias("_delivered"))
    joined = facts.join(delivered, "order_id", "left")
    on = F.col("_delivered").isNotNull()
    return joined.groupBy("customer_id").agg(
        F.sum(F.when(on, F.col("with_exclusions")).otherwise(0)).cast("bigint").alias("exclusions"),
        F.sum(F.when(on, F.col("with_extras")).otherwise(0)).cast("bigint").alias("extras"),
    )


def orders_with_both_changes(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per delivered order, items having both exclusions and extras (orders with any)."""
    both = items.filter(F.col("exclusions").isNotNull() & F.col("extras").isNotNull())
    return delivered_items(both, orders).groupBy("order_id").agg(F.count("*").alias("pizzas"))


def hourly_order_volume(items: DataFrame) -> DataFrame:
    """Items per calendar hour: ``hour``, ``pizzas_ordered``."""
    return items.groupBy(hour_start("order_time").alias("hour")).agg(
        F.count("*").alias("pizzas_ordered")
    )


def weekday_order_volume(spark: SparkSession, items: DataFrame) -> DataFrame:
    """Distinct orders per day of the week; all seven days, Sunday first."""
    per_day = items.select("order_id", weekday_name("order_time").alias("day_of_the_week")).distinct()
    counts = per_day.groupBy("day_of_the_week").agg(F.count("*").alias("total_orders"))
    spine = spark.createDataFrame([(d,) for d in WEEKDAYS], "day_of_the_week string")
    return zero_fill(spine, counts, ["day_of_the_week"], ["total_orders"])


def _micros(start, end):
    return F.timestamp_diff("MICROSECOND", start, end)


def runner_pickup_minutes(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Mean minutes from order to pickup per runner, one weight per delivered order, 2 dp."""
    joined = order_facts(items).join(
        delivered_orders(orders).filter(F.col("pickup_time").isNotNull()), "order_id"
    )
    wait = _micros(F.col("order_time"), F.col("pickup_time"))
    return joined.groupBy("runner_id").agg(
        round_ratio(F.sum(wait), F.count("*") * 60_000_000, scale=2, precision=10).alias(
            "average_minutes_to_collect"
        )
    )


def customer_average_distance(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Mean km per customer over delivered orders with a distance, one weight per order."""
    customers = items.select("order_id", "customer_id").distinct()
    joined = customers.join(
        delivered_orders(orders).filter(F.col("distance").isNotNull()), "order_id"
    )
    return joined.groupBy("customer_id").agg(
        round_mean(F.sum("distance"), F.count("*"), total_scale=2, scale=2, precision=10).alias(
            "average_distance"
        )
    )


def order_prep_time(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per delivered order with a pickup: item count and whole minutes to pickup."""
    joined = order_facts(items).join(
        delivered_orders(orders).filter(F.col("pickup_time").isNotNull()), "order_id"
    )
    micros = _micros(F.col("order_time"), F.col("pickup_time"))
    minute = F.lit(60_000_000)
    whole_minutes = ((micros - F.pmod(micros, minute)) / minute).cast("bigint")
    return joined.select(
        "order_id",
        F.col("pizzas").alias("pizzas_ordered"),
        whole_minutes.alias("minutes_to_prepare"),
    )


def delivery_duration_spread(orders: DataFrame) -> DataFrame:
    """Longest minus shortest duration of delivered orders, in minutes."""
    d = delivered_orders(orders)
    return d.agg((F.max("duration") - F.min("duration")).cast("int").alias("difference"))


def delivery_speed(orders: DataFrame) -> DataFrame:
    """Per delivered order: km, hours (2 dp) and km/h from unrounded values (2 dp)."""
    d = delivered_orders(orders).filter(F.col("distance").isNotNull() & F.col("duration").isNotNull())
    km_hundredths = unscaled(F.col("distance"), 2)
    return d.select(
        "order_id",
        "runner_id",
        F.col("distance").alias("distance_km"),
        round_ratio(F.col("duration"), F.lit(60), scale=2, precision=10).alias("duration_hr"),
        round_ratio(km_hundredths * 60, F.col("duration") * 100, scale=2, precision=10).alias(
            "average_speed_km_per_hr"
        ),
    )


def runner_success_rate(orders: DataFrame) -> DataFrame:
    """Delivered share of each runner's assigned orders, 2 dp."""
    return orders.groupBy("runner_id").agg(
        percent(F.count_if(F.col("cancellation").isNull()), F.count("*")).alias(
            "successful_delivery_percentage"
        )
    )


# ---------------------------------------------------------------- toppings


def recipe_toppings(recipes: DataFrame) -> DataFrame:
    """Recipes with their standard toppings as ``array<int>`` (column ``recipe``)."""
    return recipes.select("pizza_id", "pizza_name", id_list("toppings").alias("recipe"))


def common_toppings(recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    """Topping ids present in every recipe, with their names."""
    per_recipe = recipe_toppings(recipes).select(
        "pizza_id", F.explode(F.array_distinct("recipe")).alias("topping_id")
    )
    n_recipes = recipes.agg(F.count_distinct("pizza_id").alias("_n"))
    shared = (
        per_recipe.groupBy("topping_id")
        .agg(F.count_distinct("pizza_id").alias("_k"))
        .crossJoin(F.broadcast(n_recipes))
        .filter(F.col("_k") == F.col("_n"))
    )
    names = toppings
    return shared.join(names, "topping_id").select("topping_id", "topping_name")


def top_topping_changes(items: DataFrame, toppings: DataFrame) -> DataFrame:
    """Most requested extra and most requested exclusion, ties kept.

    Identical lists are counted once with a weight before exploding, so the
    explode runs over distinct lists rather than items.
    """

    def counts(column: str, change: str) -> DataFrame:
        lists = items.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("w"))
        return (
            lists.select(F.explode(column).alias("topping_id"), "w")
            .groupBy("topping_id")
            .agg(F.sum("w").cast("bigint").alias("requests"))
            .withColumn("change", F.lit(change))
        )

    both = counts("extras", "extra").unionByName(counts("exclusions", "exclusion"))
    best = top_with_ties(both, "requests", by=["change"])
    names = toppings
    return best.join(names, "topping_id", "left").select("change", "topping_name", "requests")


def item_labels(items: DataFrame, recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    """``Pizza - Exclude a, b - Extra c`` for every item, names in listed order."""
    x = items.join(recipe_toppings(recipes), "pizza_id", "left")
    for column in ("exclusions", "extras"):
        x = with_names(x, column, toppings, "topping_id", "topping_name", f"_{column}")
    label = F.concat_ws(
        "",
        F.col("pizza_name"),
        F.when(F.col("exclusions").isNotNull(), F.concat(F.lit(" - Exclude "), F.array_join("_exclusions", ", "))),
        F.when(F.col("extras").isNotNull(), F.concat(F.lit(" - Extra "), F.array_join("_extras", ", "))),
    )
    return x.select("order_id", label.alias("order_item"))


def kept_toppings(recipe, extras, exclusions):
    """Recipe toppings plus extras, every copy of an excluded topping removed."""
    empty = F.array().cast("array<int>")
    added = F.concat(F.coalesce(recipe, empty), F.coalesce(extras, empty))
    removed = F.coalesce(exclusions, empty)
    return F.filter(added, lambda t: ~F.array_contains(removed, t))


def ingredient_lists(items: DataFrame, recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    """``Name: a, 2xb`` per item: distinct names sorted, ``nx`` for n copies."""
    x = items.join(recipe_toppings(recipes), "pizza_id", "left")
    x = x.withColumn("_ids", kept_toppings(F.col("recipe"), F.col("extras"), F.col("exclusions")))
    x = with_names(x, "_ids", toppings, "topping_id", "topping_name", "_kept")

    def labelled(n):
        copies = F.size(F.filter(F.col("_kept"), lambda y: y == n))
        return F.when(copies > 1, F.concat(copies.cast("string"), F.lit("x"), n)).otherwise(n)

    listed = F.array_join(F.transform(F.array_sort(F.array_distinct("_kept")), labelled), ", ")
    return x.select(
        "order_id", F.concat(F.col("pizza_name"), F.lit(": "), listed).alias("ingredient_list")
    )


def ingredient_usage(items: DataFrame, orders: DataFrame, recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    """Quantity of each topping used in delivered items (recipe once each, plus extras)."""
    variants = (
        delivered_items(items, orders)
        .groupBy("pizza_id", "exclusions", "extras")
        .agg(F.count("*").alias("w"))
    )
    recipe = recipe_toppings(recipes).select("pizza_id", "recipe")
    used = variants.join(recipe, "pizza_id", "left").select(
        F.explode(kept_toppings(F.array_distinct("recipe"), F.col("extras"), F.col("exclusions"))).alias(
            "topping_id"
        ),
        "w",
    )
    totals = used.groupBy("topping_id").agg(F.sum("w").cast("bigint").alias("quantity_delivered"))
    names = toppings
    return totals.filter(F.col("quantity_delivered") > 0).join(names, "topping_id").select(
        "topping_name", "quantity_delivered"
    )


# ---------------------------------------------------------------- revenue


def delivery_revenue(items: DataFrame, orders: DataFrame, prices=DEFAULT_PRICES, default=DEFAULT_PRICE) -> DataFrame:
    """Revenue of delivered items at fixed prices."""
    d = delivered_items(items, orders)
    return d.agg(F.sum(item_price(prices, default)).cast("bigint").alias("revenue_dollars"))


def revenue_with_extras(
    items: DataFrame, orders: DataFrame, prices=DEFAULT_PRICES, default=DEFAULT_PRICE, fee=EXTRA_FEE
) -> DataFrame:
    """Revenue of delivered items with ``fee`` per listed extra."""
    d = delivered_items(items, orders)
    extras = F.when(F.col("extras").isNull(), F.lit(0)).otherwise(F.size("extras"))
    return d.agg(
        F.sum(item_price(prices, default) + extras * fee).cast("bigint").alias("revenue_dollars")
    )


def net_revenue_after_runner_fee(
    items: DataFrame, orders: DataFrame, prices=DEFAULT_PRICES, default=DEFAULT_PRICE, per_km=RUNNER_FEE_PER_KM
) -> DataFrame:
    """Delivered revenue minus ``per_km`` per km of each delivered order, exact to 2 dp."""
    revenue = delivery_revenue(items, orders, prices, default)
    distance = delivered_orders(orders).agg(
        F.coalesce(F.sum("distance"), F.lit(0)).alias("_km")
    )
    fee = F.col("_km") * F.lit(per_km).cast("decimal(4,2)")
    return revenue.crossJoin(distance).select(
        (F.col("revenue_dollars").cast("decimal(18,2)") - fee).cast("decimal(18,2)").alias(
            "revenue_dollars"
        )
    )


# ---------------------------------------------------------------- runners and ratings


def weekly_signups(runners: DataFrame, origin: str = "2021-01-01") -> DataFrame:
    """Runner registrations per 7-day period counted from ``origin``.

    ``runners`` has ``registration_date``. Columns ``week_start``, ``runners``.
    """
    o = F.lit(origin).cast("date")
    days = F.datediff(F.col("registration_date"), o)
    start = F.date_add(o, (days - F.pmod(days, F.lit(7))).cast("int"))
    return runners.groupBy(start.alias("week_start")).agg(F.count("*").alias("runners"))


def rating_rules(lo: int = 1, hi: int = 5) -> dict:
    """The load checks of a ratings table: the rating lies in ``[lo, hi]``."""
    return {f"rating_between_{lo}_and_{hi}": F.col("rating").between(lo, hi)}


def split_ratings(raw: DataFrame, lo: int = 1, hi: int = 5) -> tuple[DataFrame, DataFrame]:
    """Ratings passing the range check (NULL passes) and rejected rows with the failed rule."""
    return split_by_rules(raw, rating_rules(lo, hi))


def delivery_report(ratings: DataFrame, items: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per rating with the order's customer, times, wait, duration, speed and size."""
    facts = order_facts(items).select("order_id", "customer_id", "order_time", "pizzas")
    o = orders.select("order_id", "pickup_time", "distance", "duration")
    joined = ratings.join(o, "order_id", "left").join(facts, "order_id", "left")
    wait = F.timestamp_diff("SECOND", F.col("order_time"), F.col("pickup_time"))
    speed = round_ratio(unscaled(F.col("distance"), 2) * 60, F.col("duration") * 100, scale=2, precision=10)
    return joined.select(
        "customer_id",
        "order_id",
        "runner_id",
        "rating",
        "order_time",
        "pickup_time",
        wait.alias("time_between_order_and_pickup"),
        "duration",
        speed.alias("average_speed_km_per_h"),
        F.col("pizzas").alias("number_of_pizzas"),
    )


def hour_of_day_order_volume(items: DataFrame) -> DataFrame:
    """Items per hour of the day (0 to 23), all days pooled."""
    return items.groupBy(F.hour("order_time").alias("hour_of_day")).agg(F.count("*").alias("pizzas_ordered"))


def monday_week_signups(runners: DataFrame) -> DataFrame:
    """Runner registrations per Monday-aligned week: ``week_start`` (a Monday), ``runners``."""
    return runners.groupBy(F.trunc("registration_date", "week").alias("week_start")).agg(
        F.count("*").alias("runners")
    )
