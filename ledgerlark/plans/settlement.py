"""Bookings that close open documents: deliveries, payments, and the statements drawn from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlark.functions.clock import Clock, instant
from ledgerlark.operators.ids import assign_ids, max_id
from ledgerlark.operators.mutations import CHANGED, update_where
from ledgerlark.plans.jobs import JobOutput, Write
from ledgerlark.plans.trade import OPEN_STATUSES, paid_per_invoice
from ledgerlark.sources.schemas import INVENTORY

RECEIVE_JOB = "job_receive_purchase_orders"
SETTLE_JOB = "job_settle_paid_invoices"
DEFAULT_WAREHOUSE = INVENTORY.defaults["warehouse"]
MICROS_PER_DAY = 86_400_000_000


def receive_purchase_orders(purchases: DataFrame, lines: DataFrame, receipts: DataFrame,
                            inventory: DataFrame, as_of: Clock) -> JobOutput:
    """Book delivered orders: the new inventory, and their status 'received'.

    ``receipts`` has one row or more in ``po_id`` for each delivered order. Only orders that are
    'sent' are booked, so a receipt counts once. Goods go to the product's stock row in the default
    warehouse (of several, the one with the smallest id), or to a new one.
    """
    arrived = receipts.select(F.col("po_id").alias("received_po")).distinct()
    booked = purchases.where("status = 'sent'").join(arrived, F.col("id") == F.col("received_po")).select(
        F.col("id").alias("booked_po"))
    gains = lines.join(booked, F.col("po_id") == F.col("booked_po")).groupBy(
        F.col("product_id").alias("gaining")).agg(F.sum("quantity").alias("gain"))
    takers = inventory.where(F.col("warehouse") == DEFAULT_WAREHOUSE).groupBy(
        F.col("product_id").alias("stocked")).agg(F.min("id").alias("taker"))
    gains = gains.where("gaining is not null").join(
        takers, F.col("gaining") == F.col("stocked"), "left").select("gaining", "gain", "taker")

    taken = gains.where("taker is not null").select("taker", "gain")
    grown = inventory.join(taken, F.col("id") == F.col("taker"), "left").withColumns({
        "quantity": (F.col("quantity") + F.coalesce("gain", F.lit(0))).cast("int"),
        "updated_at": F.when(F.col("taker").isNull(), F.col("updated_at")).otherwise(instant(as_of))})
    fresh = gains.where("taker is null").select(
        F.col("gaining").alias("product_id"), F.lit(DEFAULT_WAREHOUSE).alias("warehouse"),
        F.col("gain").cast("int").alias("quantity"), instant(as_of).alias("updated_at"))
    stock = grown.select(*INVENTORY.columns).unionByName(
        assign_ids(fresh, max_id(inventory), ["product_id"]))

    marked = purchases.join(booked, F.col("id") == F.col("booked_po"), "left").withColumn(
        CHANGED, F.col("booked_po").isNotNull()).withColumn(
        "status", F.when(F.col(CHANGED), "received").otherwise(F.col("status")))
    return JobOutput(RECEIVE_JOB, stock, [
        Write("inventory", stock, "replace"),
        Write("purchase_orders", marked.select(*purchases.columns, CHANGED), "replace", CHANGED)],
        "{n} purchase order(s) received")


def settle_paid_invoices(invoices: DataFrame, payments: DataFrame) -> JobOutput:
    """Open invoices whose payments cover their amount become 'paid'; nothing changes back."""
    paid = F.coalesce("paid", F.lit(0)).cast("decimal(20,2)")
    covered = F.col("status").isin(*OPEN_STATUSES) & (paid >= F.col("amount"))
    against = invoices.join(paid_per_invoice(payments), F.col("id") == F.col("paid_invoice"), "left")
    marked = update_where(against, covered, {"status": F.lit("paid")}, mark=True).select(
        *invoices.columns, CHANGED)
    return JobOutput(SETTLE_JOB, marked.drop(CHANGED), [Write("invoices", marked, "replace", CHANGED)],
                     "{n} invoice(s) settled")


def customer_statements(invoices: DataFrame, payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Each customer's invoices and payments in order, with the balance owed after every entry.

    Balances are summed by day first and then within the day, so a customer with a large share of
    the entries is not sorted by one task.
    """
    buyers = orders.where("customer_id is not null").select(
        F.col("id").alias("ordered"), "customer_id").dropDuplicates(["ordered"])
    owners = invoices.join(buyers, F.col("order_id") == F.col("ordered"))
    billed = owners.where("status != 'cancelled'").select(
        "customer_id", F.col("issue_date").alias("entry_date"), F.lit("invoice").alias("kind"),
        F.col("id").alias("document_id"), "amount")
    received = payments.dropDuplicates(["id"]).select(
        F.col("id").alias("document_id"), "invoice_id", F.to_date("paid_at").alias("entry_date"),
        (-F.col("amount")).cast("decimal(14,2)").alias("amount"))
    paid = received.join(owners.select("customer_id", F.col("id").alias("billed")),
                         F.col("invoice_id") == F.col("billed")).select(
        "customer_id", "entry_date", F.lit("payment").alias("kind"), "document_id", "amount")
    entries = billed.unionByName(paid)

    earlier = Window.partitionBy("of_customer").orderBy("on_date").rowsBetween(
        Window.unboundedPreceding, -1)
    days = entries.groupBy(F.col("customer_id").alias("of_customer"),
                           F.col("entry_date").alias("on_date")).agg(F.sum("amount").alias("moved"))
    before = days.select("of_customer", "on_date", F.sum("moved").over(earlier).alias("brought"))
    # 'invoice' sorts before 'payment'.
    within = Window.partitionBy("customer_id", "entry_date").orderBy("kind", "document_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    balance = F.coalesce("brought", F.lit(0)) + F.sum("amount").over(within)
    return entries.join(before, (F.col("customer_id") == F.col("of_customer"))
                        & F.col("entry_date").eqNullSafe(F.col("on_date"))).select(
        "customer_id", "entry_date", "kind", "document_id", "amount",
        balance.cast("decimal(20,2)").alias("balance"))


def supplier_lead_times(purchases: DataFrame, receipts: DataFrame) -> DataFrame:
    """Days from a purchase order being sent to its first receipt, by supplier.

    ``receipts`` holds ``po_id`` and ``received_at``. Orders without a receipt are left out, and so
    are those received before they were sent.
    """
    first = receipts.groupBy("po_id").agg(F.min("received_at").alias("received"))
    took = (F.unix_micros("received") - F.unix_micros("order_date")) / F.lit(MICROS_PER_DAY)
    return purchases.join(first, F.col("id") == F.col("po_id")).select(
        "supplier_id", took.alias("days")).where("days >= 0").groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("orders"), F.min("days").alias("min_days"),
        F.avg("days").alias("avg_days"), F.max("days").alias("max_days"))
