"""A tiny sales data set with known answers: ties, an unknown rep, a rep without orders,
a customer without orders, a zero-revenue order and a product without orders.
All names and numbers are made up for the tests."""

import datetime as dt
from decimal import Decimal

from salescope import schemas

REPS = [
    (1, "Ana", None, "North", Decimal("1000.00"), None, None),
    (2, "Beto", None, "South", Decimal("2000.00"), None, None),
    (3, "Cruz", None, "South", Decimal("0.00"), None, None),
]
CUSTOMERS = [(1, "Acme", "VIP", "North"), (2, "Bolt", "Regular", "South"), (3, "Cora", "New", "South"), (4, "Dune", "New", "North")]
PRODUCTS = [
    (1, "Laptop", "Computers", None, 1, None, True),
    (2, "Mouse", "Peripherals", None, 2, None, True),
    (3, "Cable", "Peripherals", None, 2, None, True),
]
SUPPLIERS = [(1, "Alpha"), (2, "Beta")]

_ORDERS = """1,2023-12-31,1,1,1,Completed,1,400,300,2,North
2,2024-01-15,1,1,1,Completed,1,500,350,3,North
3,2024-07-01,1,1,2,Completed,5,250,100,1,North
4,2024-08-10,2,1,2,Cancelled,4,200,80,,South
5,2024-10-05,2,1,2,Pending,2,100,40,,South
6,2024-07-20,2,2,1,Completed,1,525,400,4,South
7,2024-08-20,3,2,1,Completed,1,525,400,6,South
8,2024-09-01,3,9,2,Completed,1,0,20,5,South"""


def orders():
    rows = []
    for i, line in enumerate(_ORDERS.splitlines()):
        oid, d, cust, rep, prod, status, units, rev, cost, ship, region = line.split(",")
        rev, cost = Decimal(rev), Decimal(cost)
        rows.append(
            (oid, dt.date.fromisoformat(d), int(cust), int(rep), int(prod), status, int(units), None,
             rev, cost, rev - cost, int(ship) if ship else None, region, dt.datetime(2025, 1, 1) + dt.timedelta(hours=i))
        )
    return rows


def tables(spark):
    return {
        "sales_orders": spark.createDataFrame(orders(), schemas.SALES_ORDERS),
        "reps": spark.createDataFrame(REPS, schemas.REPS),
        "customers": spark.createDataFrame(CUSTOMERS, schemas.CUSTOMERS),
        "products": spark.createDataFrame(PRODUCTS, schemas.PRODUCTS),
        "suppliers": spark.createDataFrame(SUPPLIERS, schemas.SUPPLIERS),
    }
