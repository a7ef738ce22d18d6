"""Questions that join orders, invoices, payments, purchases and rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlark.functions.clock import Clock
from ledgerlark.functions.money import round_half_up
from ledgerlark.operators.mutations import CHANGED
from ledgerlark.plans.jobs import (PAIR, JobOutput, Write, counted_orders, low_positions,
                                   mark_overdue_invoices)

HOME_CURRENCY = "THB"
RESOLVE_JOB = "job_resolve_recovered_alerts"
OPEN_STATUSES = ("pending", "overdue")


def paid_per_invoice(payments: DataFrame) -> DataFrame:
    """The sum of payments by invoice; payments with the same id are one."""
    return payments.dropDuplicates(["id"]).groupBy(F.col("invoice_id").alias("paid_invoice")).agg(
        F.sum("amount").alias("paid"))


def reconcile_payments(invoices: DataFrame, payments: DataFrame, as_of: Clock) -> DataFrame:
    """Invoices whose status, once the overdue job has run, contradicts their payments."""
    marked = mark_overdue_invoices(invoices, as_of).result
    paid = F.coalesce("paid", F.lit(0)).cast("decimal(20,2)")
    status, amount = F.col("status"), F.col("amount")
    finding = (F.when((status == "overdue") & (paid >= amount), "overdue_but_paid")
               .when((status == "paid") & (paid < amount), "paid_but_short")
               .when((status == "cancelled") & (paid > 0), "cancelled_but_paid"))
    return marked.join(paid_per_invoice(payments), F.col("id") == F.col("paid_invoice"), "left").select(
        F.col("id").alias("invoice_id"), "status", "amount", paid.alias("paid_total"),
        finding.alias("finding")).where("finding is not null")


def customers_over_credit(customers: DataFrame, orders: DataFrame, invoices: DataFrame,
                          payments: DataFrame) -> DataFrame:
    """Customers who owe more on open invoices than their credit limit.

    Sums are formed per customer before the customer table is joined, so a customer with a large
    share of the orders costs one row there.
    """
    buyers = orders.select(F.col("id").alias("ordered"), "customer_id").dropDuplicates(["ordered"])
    unpaid = invoices.where(F.col("status").isin(*OPEN_STATUSES)).join(
        paid_per_invoice(payments), F.col("id") == F.col("paid_invoice"), "left")
    owed = unpaid.join(buyers, F.col("order_id") == F.col("ordered")).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("open_invoices"),
        F.sum(F.col("amount") - F.coalesce("paid", F.lit(0))).cast("decimal(20,2)").alias("owed"))
    return owed.join(customers, F.col("customer_id") == F.col("id")).where(
        F.col("owed") > F.col("credit_limit")).select(
        "customer_id", "code", "credit_limit", "open_invoices", "owed")


def plan_replenishment(inventory: DataFrame, products: DataFrame, purchases: DataFrame,
                       lines: DataFrame) -> DataFrame:
    """What to buy: stock missing in low positions less what is on order, by product.

    Supplier and cost come from the product's latest purchase that was sent or received.
    """
    missing = F.col("reorder_level") - F.col("quantity") + 1
    short = low_positions(inventory, products).groupBy("product_id").agg(
        F.sum(missing.cast("long")).alias("shortfall"))
    bought = lines.join(purchases.where(F.col("status").isin("sent", "received")).select(
        F.col("id").alias("purchase"), "supplier_id", "status", "order_date"),
        F.col("po_id") == F.col("purchase"))
    latest = F.max_by(F.struct("supplier_id", "unit_cost"), F.struct("order_date", "purchase", "id"))
    supply = bought.groupBy(F.col("product_id").alias("bought")).agg(
        F.coalesce(F.sum(F.when(F.col("status") == "sent", F.col("quantity"))), F.lit(0)).alias("sent"),
        latest.alias("latest"))
    on_order = F.coalesce("sent", F.lit(0)).cast("long")
    return short.join(supply, F.col("product_id") == F.col("bought"), "left").select(
        "product_id", "shortfall", on_order.alias("on_order"),
        (F.col("shortfall") - on_order).alias("to_order"), "latest.supplier_id",
        "latest.unit_cost").where("to_order > 0")


def daily_revenue_in_thb(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Revenue by day in one currency, each order at the rate valid when it was placed.

    Rates and orders of a currency and hour form one ordered group, in which the last rate is carried
    to the orders after it. Orders before the hour's first rate take the last one of an earlier hour,
    from a summary of one row per currency and hour. A currency with most of the orders is thereby
    spread over as many groups as there are hours.
    """
    counted = counted_orders(orders).where("order_date is not null").select(
        "currency", F.col("order_date").alias("t"), "total_amount")
    day = F.to_date("t")
    home = counted.where(F.col("currency").eqNullSafe(HOME_CURRENCY)).select(
        day.alias("day"), F.col("total_amount").alias("worth"))
    foreign = counted.where(~F.col("currency").eqNullSafe(HOME_CURRENCY))
    quotes = rates.where(F.col("quote_currency") == HOME_CURRENCY).select(
        F.col("base_currency").alias("currency"), F.col("fetched_at").alias("t"), "rate", "id")

    events = foreign.unionByName(quotes, allowMissingColumns=True).withColumn(
        "hour", F.date_trunc("hour", "t"))
    # At one instant a rate comes before the orders, and of two rates the greater id comes last.
    order = [F.col("t"), F.col("id").isNull(), F.col("id")]
    so_far = Window.partitionBy("currency", "hour").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    priced = events.withColumn("recent", F.last("rate", ignorenulls=True).over(so_far)).where("id is null")

    hours = events.groupBy("currency", "hour").agg(
        F.max_by("rate", F.when(F.col("id").isNotNull(), F.struct("t", "id"))).alias("last"))
    earlier = Window.partitionBy("currency").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = hours.select(F.col("currency").alias("of"), F.col("hour").alias("at"),
                          F.last("last", ignorenulls=True).over(earlier).alias("before"))
    worth = round_half_up(F.col("total_amount") * F.coalesce("recent", "before"), 2, 20)
    converted = priced.join(before, F.col("currency").eqNullSafe(F.col("of"))
                            & (F.col("hour") == F.col("at"))).select(day.alias("day"), worth.alias("worth"))
    return home.unionByName(converted).groupBy(F.col("day").alias("order_day")).agg(
        F.count(F.lit(1)).cast("int").alias("total_orders"),
        F.count(F.when(F.col("worth").isNull(), 1)).cast("int").alias("unconverted_orders"),
        F.coalesce(F.sum("worth"), F.lit(0)).cast("decimal(20,2)").alias("revenue_thb"))


def archive_rate_history(rates: DataFrame) -> DataFrame:
    """One row per pair and day: first, last, lowest and highest rate, and how many there were."""
    when = F.struct("fetched_at", "id")
    return rates.dropDuplicates(["id", *PAIR, "fetched_at"]).groupBy(
        *PAIR, F.to_date("fetched_at").alias("rate_date")).agg(
        F.min_by("rate", when).alias("first_rate"), F.max_by("rate", when).alias("last_rate"),
        F.min("rate").alias("low_rate"), F.max("rate").alias("high_rate"),
        F.count(F.lit(1)).alias("observations"))


def keep_archived(archive: DataFrame, rates: DataFrame) -> DataFrame:
    """The archive with the days that the history holds now.

    A day that the cleanup has cut into keeps the row that saw more observations.
    """
    rows = archive.unionByName(archive_rate_history(rates).select(*archive.columns))
    values = [c for c in archive.columns if c not in (*PAIR, "rate_date")]
    fullest = F.max_by(F.struct(*values), "observations").alias("kept")
    return rows.groupBy(*PAIR, "rate_date").agg(fullest).select(*PAIR, "rate_date", "kept.*")


def resolve_recovered_alerts(alerts: DataFrame, inventory: DataFrame,
                             products: DataFrame) -> JobOutput:
    """Resolve open alerts of positions whose every stock row is above its level again."""
    levels = products.select(F.col("id").alias("product"), F.col("reorder_level").alias("level"))
    above = F.coalesce(F.col("quantity") > F.col("level"), F.lit(False))
    recovered = inventory.join(levels, F.col("product_id") == F.col("product"), "left").groupBy(
        F.col("product_id").alias("at_product"), F.col("warehouse").alias("at_warehouse")).agg(
        F.min(above).alias("recovered"))
    resolves = (F.col("alert_status") == "open") & F.coalesce("recovered", F.lit(False))
    marked = alerts.join(recovered, (F.col("product_id") == F.col("at_product"))
                         & (F.col("warehouse") == F.col("at_warehouse")), "left").withColumn(
        CHANGED, F.coalesce(resolves, F.lit(False))).withColumn(
        "alert_status", F.when(F.col(CHANGED), "resolved").otherwise(F.col("alert_status")))
    marked = marked.select(*alerts.columns, CHANGED)
    return JobOutput(RESOLVE_JOB, marked.drop(CHANGED),
                     [Write("stock_alerts", marked, "replace", CHANGED)], "{n} alert(s) resolved")


def orders_without_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders whose customer has no row, or is not given."""
    known = customers.select(F.col("id").alias("known"))
    return orders.join(known, F.col("customer_id") == F.col("known"), "left_anti").select(
        F.col("id").alias("order_id"), "customer_id").distinct()
