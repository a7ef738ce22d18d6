"""Declared tables: Spark schema plus the schema's rules, kept as plain data.

Every scan, check, default and write in the package is driven by these specs,
so a table's rules are stated in exactly one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Allowed values of the status columns (the order, invoice, alert and log domains).
ORDER_STATUSES = ("draft", "confirmed", "shipped", "completed", "cancelled")
INVOICE_STATUSES = ("pending", "paid", "overdue", "cancelled")
ALERT_STATUSES = ("open", "resolved")
LOG_STATUSES = ("success", "error")


@dataclass(frozen=True)
class ForeignKey:
    """``column`` of the child refers to ``parent_column`` of ``parent``."""

    column: str
    parent: str
    parent_column: str = "id"


@dataclass(frozen=True)
class TableSpec:
    """One table: its columns and the rules the schema states for them.

    ``lengths`` are character limits of string columns, ``nullable`` the
    columns that may hold nulls, ``unique`` the keys beyond the primary key
    ``key``, ``domains`` the allowed values per column, ``defaults`` the
    values of omitted columns (the string ``"as_of"`` means the run's clock)
    and ``sort_by`` the in-file order written for min/max skipping.
    """

    name: str
    schema: T.StructType
    key: tuple[str, ...] = ("id",)
    unique: tuple[tuple[str, ...], ...] = ()
    nullable: frozenset[str] = frozenset()
    lengths: dict[str, int] = field(default_factory=dict)
    domains: dict[str, tuple[str, ...]] = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()
    defaults: dict[str, object] = field(default_factory=dict)
    sort_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def required(self) -> list[str]:
        return [c for c in self.columns if c not in self.nullable]

    def type_of(self, column: str) -> T.DataType:
        return self.schema[column].dataType


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LONG, INT, STR, BOOL = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType()
DATE, TS = T.DateType(), T.TimestampType()


def DEC(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


PRODUCTS = TableSpec(
    name="products",
    schema=_schema(("id", LONG), ("category_id", LONG), ("sku", STR), ("name", STR),
                   ("unit_price", DEC(12, 2)), ("cost_price", DEC(12, 2)),
                   ("reorder_level", INT), ("is_active", BOOL)),
    unique=(("sku",),),
    lengths={"sku": 50, "name": 200},
    defaults={"reorder_level": 10, "is_active": True},
    sort_by=("id",),
)

INVENTORY = TableSpec(
    name="inventory",
    schema=_schema(("id", LONG), ("product_id", LONG), ("warehouse", STR),
                   ("quantity", INT), ("updated_at", TS)),
    unique=(("product_id", "warehouse"),),
    lengths={"warehouse": 50},
    foreign_keys=(ForeignKey("product_id", "products"),),
    defaults={"warehouse": "MAIN", "quantity": 0, "updated_at": "as_of"},
    sort_by=("product_id", "warehouse"),
)

STOCK_ALERTS = TableSpec(
    name="stock_alerts",
    schema=_schema(("id", LONG), ("product_id", LONG), ("warehouse", STR),
                   ("current_qty", INT), ("reorder_level", INT),
                   ("alert_status", STR), ("created_at", TS)),
    lengths={"warehouse": 50, "alert_status": 20},
    domains={"alert_status": ALERT_STATUSES},
    foreign_keys=(ForeignKey("product_id", "products"),),
    defaults={"alert_status": "open", "created_at": "as_of"},
    sort_by=("product_id", "warehouse"),
)

SALES_ORDERS = TableSpec(
    name="sales_orders",
    schema=_schema(("id", LONG), ("order_no", STR), ("customer_id", LONG), ("status", STR),
                   ("order_date", TS), ("currency", STR), ("total_amount", DEC(14, 2))),
    unique=(("order_no",),),
    lengths={"order_no": 30, "currency": 3},
    domains={"status": ORDER_STATUSES},
    defaults={"status": "confirmed", "order_date": "as_of", "currency": "THB",
              "total_amount": 0},
    sort_by=("order_date",),
)

INVOICES = TableSpec(
    name="invoices",
    schema=_schema(("id", LONG), ("invoice_no", STR), ("order_id", LONG),
                   ("issue_date", DATE), ("due_date", DATE), ("amount", DEC(14, 2)),
                   ("status", STR)),
    unique=(("invoice_no",),),
    lengths={"invoice_no": 30},
    domains={"status": INVOICE_STATUSES},
    foreign_keys=(ForeignKey("order_id", "sales_orders"),),
    defaults={"status": "pending"},
    sort_by=("status", "due_date"),
)

EXCHANGE_RATES = TableSpec(
    name="exchange_rates",
    schema=_schema(("id", LONG), ("base_currency", STR), ("quote_currency", STR),
                   ("rate", DEC(18, 6)), ("fetched_at", TS)),
    lengths={"base_currency": 3, "quote_currency": 3},
    defaults={"fetched_at": "as_of"},
    # Time first: retention, recent-rate and replay filters skip row groups.
    sort_by=("fetched_at", "base_currency", "quote_currency"),
)

DAILY_SALES_SUMMARY = TableSpec(
    name="daily_sales_summary",
    schema=_schema(("id", LONG), ("summary_date", DATE), ("total_orders", INT),
                   ("total_revenue", DEC(16, 2)), ("avg_order_value", DEC(16, 2)),
                   ("generated_at", TS)),
    unique=(("summary_date",),),
    defaults={"total_orders": 0, "total_revenue": 0, "avg_order_value": 0,
              "generated_at": "as_of"},
    sort_by=("summary_date",),
)

CRON_JOB_LOGS = TableSpec(
    name="cron_job_logs",
    schema=_schema(("id", LONG), ("job_name", STR), ("run_at", TS), ("status", STR),
                   ("message", STR)),
    nullable=frozenset({"message"}),
    lengths={"job_name": 100, "status": 20, "message": 500},
    domains={"status": LOG_STATUSES},
    defaults={"run_at": "as_of", "status": "success"},
    sort_by=("run_at", "job_name"),
)

# Inputs that feed the jobs but carry no schema rules of their own.
STOCK_CHANGES = TableSpec(
    name="stock_changes",
    schema=_schema(("change_id", LONG), ("product_id", LONG), ("warehouse", STR),
                   ("quantity", INT), ("changed_at", TS), ("seq", LONG)),
    key=("change_id",),
)

ORDER_CHANGES = TableSpec(
    name="order_changes",
    schema=_schema(("change_id", LONG), ("order_id", LONG), ("order_no", STR),
                   ("customer_id", LONG), ("status", STR), ("order_date", TS),
                   ("total_amount", DEC(14, 2)), ("changed_at", TS), ("seq", LONG)),
    key=("change_id",),
)

RATE_ADJUSTMENTS = TableSpec(
    name="rate_adjustments",
    schema=_schema(("base_currency", STR), ("quote_currency", STR), ("delta", DEC(9, 8))),
    key=("base_currency", "quote_currency"),
)

JOB_RUN_DETAILS = TableSpec(
    name="job_run_details",
    schema=_schema(("runid", LONG), ("jobid", LONG), ("jobname", STR), ("status", STR),
                   ("return_message", STR), ("start_time", TS), ("end_time", TS)),
    key=("runid",),
    nullable=frozenset({"return_message", "end_time"}),
    sort_by=("start_time",),
)

CUSTOMERS = TableSpec(
    name="customers",
    schema=_schema(("id", LONG), ("code", STR), ("name", STR), ("email", STR), ("phone", STR),
                   ("credit_limit", DEC(14, 2)), ("created_at", TS)),
    unique=(("code",),),
    nullable=frozenset({"email", "phone"}),
    lengths={"code": 20, "name": 200, "email": 255, "phone": 50},
)

PURCHASE_ORDERS = TableSpec(
    name="purchase_orders",
    schema=_schema(("id", LONG), ("po_no", STR), ("supplier_id", LONG), ("status", STR),
                   ("order_date", TS), ("total_amount", DEC(14, 2))),
    unique=(("po_no",),),
    lengths={"po_no": 30},
    domains={"status": ("draft", "sent", "received", "cancelled")},
)

PURCHASE_ORDER_ITEMS = TableSpec(
    name="purchase_order_items",
    schema=_schema(("id", LONG), ("po_id", LONG), ("product_id", LONG), ("quantity", INT),
                   ("unit_cost", DEC(12, 2))),
    foreign_keys=(ForeignKey("po_id", "purchase_orders"), ForeignKey("product_id", "products")),
)

PAYMENTS = TableSpec(
    name="payments",
    schema=_schema(("id", LONG), ("invoice_id", LONG), ("paid_at", TS), ("amount", DEC(14, 2)),
                   ("method", STR)),
    domains={"method": ("transfer", "credit_card", "cash", "cheque")},
    foreign_keys=(ForeignKey("invoice_id", "invoices"),),
)

#: Tables of customers, purchases and payments; parents come first.
TRADE_TABLES: tuple[TableSpec, ...] = (CUSTOMERS, PURCHASE_ORDERS, PURCHASE_ORDER_ITEMS, PAYMENTS)

DEPARTMENTS = TableSpec(
    name="departments",
    schema=_schema(("id", LONG), ("name", STR), ("created_at", TS)),
    unique=(("name",),),
    lengths={"name": 100},
    defaults={"created_at": "as_of"},
)

PRODUCT_CATEGORIES = TableSpec(
    name="product_categories",
    schema=_schema(("id", LONG), ("name", STR)),
    unique=(("name",),),
    lengths={"name": 100},
)

EMPLOYEES = TableSpec(
    name="employees",
    schema=_schema(("id", LONG), ("department_id", LONG), ("first_name", STR), ("last_name", STR),
                   ("email", STR), ("position", STR), ("salary", DEC(12, 2)), ("hired_at", DATE),
                   ("is_active", BOOL)),
    unique=(("email",),),
    nullable=frozenset({"position", "hired_at"}),
    lengths={"first_name": 100, "last_name": 100, "email": 255, "position": 100},
    foreign_keys=(ForeignKey("department_id", "departments"),),
    defaults={"salary": 0, "is_active": True},
)

SUPPLIERS = TableSpec(
    name="suppliers",
    schema=_schema(("id", LONG), ("code", STR), ("name", STR), ("email", STR), ("phone", STR),
                   ("created_at", TS)),
    unique=(("code",),),
    nullable=frozenset({"email", "phone"}),
    lengths={"code": 20, "name": 200, "email": 255, "phone": 50},
    defaults={"created_at": "as_of"},
)

SALES_ORDER_ITEMS = TableSpec(
    name="sales_order_items",
    schema=_schema(("id", LONG), ("order_id", LONG), ("product_id", LONG), ("quantity", INT),
                   ("unit_price", DEC(12, 2))),
    foreign_keys=(ForeignKey("order_id", "sales_orders"), ForeignKey("product_id", "products")),
)

#: Tables of the organisation and the order lines; parents come first.
MASTER_TABLES: tuple[TableSpec, ...] = (
    DEPARTMENTS, PRODUCT_CATEGORIES, EMPLOYEES, SUPPLIERS, SALES_ORDER_ITEMS)

#: Rates condensed by pair and day, which the cleanup job leaves alone.
RATE_ARCHIVE = TableSpec(
    name="rate_archive",
    schema=_schema(("base_currency", STR), ("quote_currency", STR), ("rate_date", DATE),
                   ("first_rate", DEC(18, 6)), ("last_rate", DEC(18, 6)), ("low_rate", DEC(18, 6)),
                   ("high_rate", DEC(18, 6)), ("observations", LONG)),
    key=("base_currency", "quote_currency", "rate_date"),
)

#: Orders and their sum for every date, kept by the order stream.
DAILY_ORDER_TOTALS = TableSpec(
    name="daily_order_totals",
    schema=_schema(("summary_date", DATE), ("__n", LONG), ("__total", DEC(30, 2))),
    key=("summary_date",),
)

#: The last batch, and the day, up to which a stream has brought each table.
STREAM_PROGRESS = TableSpec(
    name="stream_progress",
    schema=_schema(("table_name", STR), ("batch", LONG), ("day", DATE)),
    key=("table_name",),
    nullable=frozenset({"batch", "day"}),
)

#: The eight tables that carry schema rules; parents come first.
SCHEMA_TABLES: tuple[TableSpec, ...] = (
    PRODUCTS, SALES_ORDERS, INVENTORY, STOCK_ALERTS, INVOICES, EXCHANGE_RATES,
    DAILY_SALES_SUMMARY, CRON_JOB_LOGS,
)

ALL_TABLES: dict[str, TableSpec] = {
    spec.name: spec for spec in SCHEMA_TABLES + (
        STOCK_CHANGES, ORDER_CHANGES, RATE_ADJUSTMENTS, JOB_RUN_DETAILS, RATE_ARCHIVE,
        DAILY_ORDER_TOTALS, STREAM_PROGRESS, *TRADE_TABLES, *MASTER_TABLES)
}


def spec_for(name: str) -> TableSpec:
    try:
        return ALL_TABLES[name]
    except KeyError:
        raise KeyError(f"unknown table {name!r}; known: {sorted(ALL_TABLES)}") from None
