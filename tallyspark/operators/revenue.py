"""Revenue reports: monthly business metrics, the subscription revenue bridge,
payback of marketing spend, and what explains a fall in daily revenue.

Amounts are summed as decimals, so totals are exact to the cent and do not
depend on the order in which Spark adds them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import EDGE_SPACE_PATTERN, any_true, safe_div, utc_date

MONEY = "decimal(18,2)"


def month_of(day: F.Column | str) -> F.Column:
    """First day of the month of a date or UTC timestamp."""
    return F.trunc(utc_date(day), "month")


def total(value: F.Column) -> F.Column:
    """Exact sum of an amount, 0 when there is none."""
    return F.coalesce(F.sum(value.try_cast(MONEY)), F.lit(0).cast(MONEY))


def _customers_at_month_start(orders: DataFrame, churn: DataFrame) -> DataFrame:
    """(month, change, left) rows: how the number of customers changes at a
    month's start, and how many of its customers left during the month.

    An account is a customer from an order until it churns. Its days with
    orders or churn are put in date order; a month's start is looked up among
    them as a third kind of day. An account has a few such days at most per
    calendar day, however many orders it places.
    """
    look, order, leave = 0, 1, 2
    days = (
        orders.select("user_id", utc_date("ordered_at").alias("day"), F.lit(order).alias("kind"))
        .unionByName(churn.select("user_id", F.col("churned_at").alias("day"), F.lit(leave).alias("kind")))
        .unionByName(churn.select("user_id", month_of("churned_at").alias("day"), F.lit(look).alias("kind")))
        .filter(F.col("day").isNotNull())
        .distinct()
    )
    earlier = Window.partitionBy("user_id").orderBy("day", "kind").rowsBetween(Window.unboundedPreceding, -1)
    last = F.last(F.when(F.col("kind") != look, F.col("kind")), ignorenulls=True).over(earlier)
    states = days.withColumn("was", F.coalesce(last == order, F.lit(False)))
    change = F.when((F.col("kind") == order) & ~F.col("was"), 1).when((F.col("kind") == leave) & F.col("was"), -1)
    looked = F.col("kind") == look
    return (
        states.select(
            F.when(looked, F.col("day")).otherwise(F.add_months(month_of("day"), 1)).alias("month"),
            F.coalesce(change, F.lit(0)).alias("change"),
            (looked & F.col("was")).cast("int").alias("left"),
        )
        .groupBy("month")
        .agg(F.sum("change").alias("change"), F.sum("left").alias("left"))
    )


def business_metrics(
    spend: DataFrame, orders: DataFrame, churn: DataFrame, weekly: DataFrame, gross_margin: float = 0.8
) -> DataFrame:
    """Per month with orders: acquisition cost, conversion rate, daily to monthly
    active ratio, churn rate, recurring revenue and lifetime value.

    New customers are accounts whose first conversion order falls in the month;
    visitors and spend come from the marketing ledger, each entry once. The
    churn rate is the share of the customers at the month's start that left in
    it. Recurring revenue leaves out add-ons; lifetime value is its mean per
    account times ``gross_margin`` over the churn rate. A zero denominator
    gives NULL.
    """
    recurring = F.col("plan") != "addon"
    per_month = orders.groupBy(month_of("ordered_at").alias("month")).agg(
        total(F.when(recurring, F.col("amount"))).cast("double").alias("mrr"),
        F.count_distinct(F.when(recurring, F.col("user_id"))).alias("subscribers"),
    )
    won = (
        orders.filter("new_conversion")
        .groupBy("user_id")
        .agg(month_of(F.min("ordered_at")).alias("month"))
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("won"))
    )
    marketing = (
        spend.dropDuplicates(["entry_id"])
        .groupBy(month_of("day").alias("month"))
        .agg(total(F.col("amount")).cast("double").alias("spend"), F.sum("visitors").alias("visitors"))
    )
    active = weekly.groupBy(month_of("week").alias("month")).agg(
        F.sum("active_days").alias("active_days"),
        F.count_distinct(F.when(F.col("active_days") > 0, F.col("user_id"))).alias("active_users"),
    )
    # All frames from here on hold one row per month.
    to_date = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    customers = (
        _customers_at_month_start(orders, churn)
        .join(per_month.select("month"), "month", "full")
        .select("month", F.coalesce(F.sum("change").over(to_date), F.lit(0)).alias("customers"), "left")
    )
    months = per_month
    for part in (won, marketing, active, customers):
        months = months.join(part, "month", "left")
    first_sunday = F.next_day(F.date_sub("month", 1), "Sunday")
    sundays = F.floor(F.datediff(F.last_day("month"), first_sunday) / 7) + 1
    churn_rate = safe_div(F.coalesce("left", F.lit(0)) * 100.0, F.nullif("customers", F.lit(0)))
    return months.withColumn("churn_rate", churn_rate).select(
        "month",
        safe_div(F.coalesce("spend", F.lit(0.0)), "won").alias("cac"),
        safe_div(F.coalesce("won", F.lit(0)) * 100.0, "visitors").alias("conversion_rate"),
        safe_div(F.col("active_days") / (sundays * 7), "active_users").alias("dau_mau"),
        "churn_rate",
        "mrr",
        safe_div(safe_div("mrr", "subscribers") * gross_margin, F.col("churn_rate") / 100.0).alias("ltv"),
    )


def mrr_movements(orders: DataFrame) -> DataFrame:
    """Monthly bridge of subscription revenue, one row per calendar month.

    Each account's revenue is compared with its revenue a month before: new
    (never had any), reactivated (had some earlier), expansion, contraction or
    churned. The movements add up to the change of the month's total.
    """
    paid = orders.filter((F.col("plan") != "addon") & F.col("amount").isNotNull())
    revenue = paid.groupBy("user_id", month_of("ordered_at").alias("month")).agg(total(F.col("amount")).alias("r"))
    # A month without revenue is the same as a month without orders.
    account = Window.partitionBy("user_id").orderBy("month")
    moves = revenue.filter("r != 0").select(
        "month", "r",
        F.lag("month").over(account).alias("before"), F.lag("r").over(account).alias("p"),
        F.lead("month").over(account).alias("after"),
    )
    goes_on = F.col("before") == F.add_months("month", -1)
    change = F.col("r") - F.col("p")
    none = F.lit(None).cast(MONEY)
    parts = F.array(
        F.struct(
            "month", F.col("r").alias("mrr"),
            F.when(F.col("before").isNull(), F.col("r")).alias("new_mrr"),
            F.when(F.col("before").isNotNull() & ~goes_on, F.col("r")).alias("reactivated"),
            F.when(goes_on & (change > 0), change).alias("expansion"),
            F.when(goes_on & (change < 0), change).alias("contraction"),
            none.alias("churned"),
        ),
        # What is gone in the month after, unless the account has revenue there.
        F.struct(
            F.add_months("month", 1).alias("month"), none.alias("mrr"), none.alias("new_mrr"), none.alias("reactivated"),
            none.alias("expansion"), none.alias("contraction"),
            F.when(F.coalesce(F.col("after") != F.add_months("month", 1), F.lit(True)), -F.col("r")).alias("churned"),
        ),
    )
    columns = ["mrr", "new_mrr", "reactivated", "expansion", "contraction", "churned"]
    sums = moves.select(F.inline(parts)).groupBy("month").agg(*[F.sum(c).alias(c) for c in columns])
    span = revenue.agg(F.min("month").alias("first"), F.max("month").alias("last")).filter("first is not null")
    calendar = span.select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    return calendar.join(sums, "month", "left").select(
        "month", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in columns]
    )


def acquisition_payback(spend: DataFrame, connections: DataFrame, orders: DataFrame) -> DataFrame:
    """Per channel and signup month: spend, accounts won, paying accounts, cost of
    each, their revenue, and the months until it covers the spend.

    An account belongs to the channel of its earliest signup. Spend, accounts
    and revenue are stacked by months since signup, so one aggregate combines
    them and an account's orders count once per month.
    """
    def channel(name: str) -> F.Column:
        return F.lower(F.regexp_replace(name, EDGE_SPACE_PATTERN, ""))

    first = F.min_by(F.struct("name", "user_created_at"), F.struct("user_created_at", "integration_id"))
    accounts = (
        connections.filter(F.col("user_created_at").isNotNull())
        .groupBy("user_id")
        .agg(first.alias("s"))
        .select("user_id", channel("s.name").alias("channel"), month_of("s.user_created_at").alias("month"))
    )
    sales = orders.groupBy("user_id", month_of("ordered_at").alias("ordered")).agg(
        total(F.col("amount")).alias("revenue"), any_true(F.col("new_conversion")).alias("converts")
    )
    per_account = sales.groupBy("user_id").agg(
        F.bool_or("converts").alias("pays"), F.collect_list(F.struct("ordered", "revenue")).alias("sales")
    )
    zero, none = F.lit(0).cast(MONEY), F.lit(0).cast("long")
    owned = accounts.join(per_account, "user_id", "left")
    won = owned.select(
        "channel", "month", F.lit(0).alias("k"), zero.alias("spend"), F.lit(1).cast("long").alias("accounts"),
        F.coalesce("pays", F.lit(False)).cast("long").alias("paying"), zero.alias("revenue"),
    )
    earned = (
        owned.select("channel", "month", F.inline("sales"))
        .filter(F.col("ordered") >= F.col("month"))
        .select(
            "channel", "month", F.months_between("ordered", "month").cast("int").alias("k"), zero.alias("spend"),
            none.alias("accounts"), none.alias("paying"), "revenue",
        )
    )
    spent = spend.dropDuplicates(["entry_id"]).select(
        channel("channel").alias("channel"), month_of("day").alias("month"), F.lit(0).alias("k"),
        F.coalesce(F.col("amount").try_cast(MONEY), zero).alias("spend"), none.alias("accounts"), none.alias("paying"),
        zero.alias("revenue"),
    )
    by_age = (
        won.unionByName(earned).unionByName(spent)
        .groupBy("channel", "month", "k")
        .agg(*[F.sum(c).alias(c) for c in ("spend", "accounts", "paying", "revenue")])
    )
    cohort = Window.partitionBy("channel", "month")
    so_far = F.sum("revenue").over(cohort.orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    covered = by_age.withColumn("covered", so_far >= F.sum("spend").over(cohort))
    return covered.groupBy("channel", "month").agg(
        F.sum("spend").cast("double").alias("spend"),
        F.sum("accounts").alias("accounts"),
        F.sum("paying").alias("paying"),
        safe_div(F.sum("spend"), F.nullif(F.sum("paying"), F.lit(0))).alias("cost_per_paying"),
        F.sum("revenue").cast("double").alias("revenue"),
        F.min(F.when(F.col("covered"), F.col("k"))).alias("payback_months"),
    )


def revenue_drop_factors(
    orders: DataFrame, profiles: DataFrame, ratio: float = 0.9, days: int = 28, top: int = 3
) -> DataFrame:
    """Days whose revenue fell below ``ratio`` of the mean of the ``days`` before,
    each with the ``top`` plans, countries and industries that lost most.

    ``profiles`` holds one row per account. Every group's daily revenue is
    handed to the days it is compared with, so groups and totals come from one
    aggregate over (day, group) rows.
    """
    sales = orders.groupBy("user_id", "plan", utc_date("ordered_at").alias("day")).agg(total(F.col("amount")).alias("r"))
    known = sales.join(profiles.select("user_id", "country", "industry"), "user_id", "left")
    # The day's total is a group of its own, told by a NULL dimension.
    groups = F.array(
        F.struct(F.lit(None).cast("string").alias("dimension"), F.lit(None).cast("string").alias("value")),
        *[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in ("country", "industry", "plan")],
    )
    daily = known.select("day", "r", F.inline(groups)).groupBy("day", "dimension", "value").agg(F.sum("r").alias("r"))
    span = daily.filter("dimension is null").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    compared = (
        daily.select("dimension", "value", "r", F.explode(F.sequence(F.lit(0), F.lit(days))).alias("ago"), "day")
        .select("dimension", "value", "r", "ago", F.expr("date_add(day, ago)").alias("day"))
        .groupBy("day", "dimension", "value")
        .agg(total(F.when(F.col("ago") == 0, F.col("r"))).alias("actual"), total(F.when(F.col("ago") > 0, F.col("r"))).alias("before"))
    )
    first, last = span.select("first").scalar(), span.select("last").scalar()
    full = compared.filter((F.col("day") >= F.date_add(first, days)) & (F.col("day") <= last))
    expected = F.col("before").cast("double") / days
    alerts = full.filter(F.col("dimension").isNull() & (F.col("actual") * days < F.col("before") * F.lit(str(ratio)).cast("decimal(9,6)"))).select(
        "day", F.col("actual").cast("double").alias("actual"), expected.alias("expected")
    )
    # Compared as a multiple of the shortfall, which is exact.
    lost = full.filter(F.col("dimension").isNotNull()).withColumn("lost", F.col("before") - F.col("actual") * days)
    order = Window.partitionBy("day").orderBy(F.col("lost").desc(), "dimension", F.col("value").asc_nulls_last())
    ranked = lost.filter("lost > 0").drop("actual", "before").join(alerts, "day").withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= top).select(
        "day", "rank", "actual", "expected", "dimension", "value", (F.col("lost").cast("double") / days).alias("shortfall")
    )


__all__ = ["acquisition_payback", "business_metrics", "mrr_movements", "revenue_drop_factors"]
