"""Declared schemas of the raw sales tables and of the published models.

The raw tables are what the loaders receive: an order feed, four dimension
tables and a text export of distributor spreadsheets.  Every column is
nullable so that data tests can find violations instead of the reader
rejecting rows.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SALES_ORDERS = _schema(
    ("order_id", StringType()),
    ("order_date", DateType()),
    ("customer_id", LongType()),
    ("rep_id", LongType()),
    ("product_id", LongType()),
    ("status", StringType()),
    ("units", IntegerType()),
    ("unit_price", DecimalType(10, 2)),
    ("revenue", DecimalType(12, 2)),
    ("cost", DecimalType(12, 2)),
    ("profit", DecimalType(12, 2)),
    ("days_to_ship", IntegerType()),
    ("region", StringType()),
    ("loaded_at", TimestampType()),
)

CUSTOMERS = _schema(
    ("customer_id", LongType()),
    ("name", StringType()),
    ("tier", StringType()),
    ("region", StringType()),
)

REPS = _schema(
    ("rep_id", LongType()),
    ("rep_name", StringType()),
    ("hire_date", DateType()),
    ("region", StringType()),
    ("annual_quota", DecimalType(14, 2)),
    ("base_salary", DecimalType(14, 2)),
    ("manager", StringType()),
)

PRODUCTS = _schema(
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("category", StringType()),
    ("unit_price", DecimalType(14, 2)),
    ("supplier_id", LongType()),
    ("launch_date", DateType()),
    ("is_active", BooleanType()),
)

SUPPLIERS = _schema(
    ("supplier_id", LongType()),
    ("supplier_name", StringType()),
)

# The distributor export arrives as text; names are compared exactly.
DISTRIBUTOR_ORDERS = _schema(
    *[
        (name, StringType())
        for name in (
            "order_ref",
            "order_date",
            "customer_name",
            "sales_rep",
            "product",
            "qty",
            "net_total",
            "discount",
            "ship_status",
            "comments",
        )
    ]
)

RAW_TABLES: dict[str, StructType] = {
    "sales_orders": SALES_ORDERS,
    "customers": CUSTOMERS,
    "reps": REPS,
    "products": PRODUCTS,
    "suppliers": SUPPLIERS,
    "distributor_orders": DISTRIBUTOR_ORDERS,
}

# Columns of the order feed, in stored order.
ORDER_COLUMNS = [f.name for f in SALES_ORDERS.fields]

# Numeric columns of the order feed that profiling summarises.
ORDER_NUMERIC_COLUMNS = [
    "customer_id",
    "rep_id",
    "product_id",
    "units",
    "unit_price",
    "revenue",
    "cost",
    "profit",
    "days_to_ship",
]
