"""Attaching dimension attributes to orders.

Reps, products and suppliers are fixed lists: joining them onto orders is a
broadcast hash join that Spark plans from their measured file size, so the
order rows never shuffle for it.  Customers grow with the orders (about one
customer row per five orders), so customer lookups pre-aggregate the orders
to one row per customer key (and whatever else the analysis groups by)
before joining.  The join then shuffles aggregated rows instead of raw
orders, and a customer holding a third of all orders costs one row per input
split rather than a third of the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def with_rep(orders: DataFrame, reps: DataFrame, *cols: str) -> DataFrame:
    """Left join rep attributes (default rep_name, annual_quota) by rep_id."""
    cols = cols or ("rep_name", "annual_quota")
    return orders.join(reps.select("rep_id", *cols), "rep_id", "left")


def with_product(orders: DataFrame, products: DataFrame, *cols: str) -> DataFrame:
    """Left join product attributes (default product_name, category) by product_id."""
    cols = cols or ("product_name", "category")
    return orders.join(products.select("product_id", *cols), "product_id", "left")


def with_supplier(df: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Left join supplier_name by the product's supplier_id."""
    return df.join(suppliers.select("supplier_id", "supplier_name"), "supplier_id", "left")


def with_customer(df: DataFrame, customers: DataFrame, *cols: str, prefix: str = "") -> DataFrame:
    """Left join customer attributes by customer_id.

    ``df`` should already be aggregated to the customer grain.  Columns can be
    renamed with a prefix, since customers carry their own ``region``.
    """
    cols = cols or ("name", "tier", "region")
    right = customers.select("customer_id", *[customers[c].alias(prefix + c) for c in cols])
    return df.join(right, "customer_id", "left")
