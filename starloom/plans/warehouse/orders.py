"""Star schema for customers and orders, built with the same operators as the user star schema."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit

from starloom.functions.logic import first_matching_label
from starloom.operators.calendar import with_date_key
from starloom.operators.numbering import assign_surrogate_keys
from starloom.operators.skew import salted_join
from starloom.plans.warehouse.dimensions import fill_calendar
from starloom.schemas import DIM_DATES_SCHEMA, DOUBLE, INT, LONG, TEXT, schema
from starloom.session import run_in_parallel
from starloom.sources.catalog import read_tables
from starloom.sources.storage import Workspace, materialize
from starloom.sources.tables import StoredTable

DIM_CUSTOMERS_SCHEMA = schema(
    customer_key=LONG, c_custkey=LONG, c_name=TEXT, c_mktsegment=TEXT
)
FACT_ORDERS_SCHEMA = schema(
    o_orderkey=LONG, customer_key=LONG, date_key=LONG, o_totalprice=DOUBLE, batch=INT
)
REJECTED_ORDERS_SCHEMA = schema(o_orderkey=LONG, batch=INT, reason=TEXT)


class OrderStar:
    """Customer and date dimensions and an insert-only order fact table, stored under one directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.customers = StoredTable(
            spark, f"{path}/dim_customers", DIM_CUSTOMERS_SCHEMA
        )
        self.dates = StoredTable(spark, f"{path}/dim_dates", DIM_DATES_SCHEMA)
        self.facts = StoredTable(spark, f"{path}/fact_orders", FACT_ORDERS_SCHEMA)
        self.rejected = StoredTable(
            spark, f"{path}/rejected_orders", REJECTED_ORDERS_SCHEMA
        )

    def add_customers(self, customers: DataFrame) -> None:
        """Append new customers, assigning surrogate keys in order of ``c_custkey``, which must be unique."""
        existing = self.customers.read()
        new_customers = customers.select(DIM_CUSTOMERS_SCHEMA.names[1:]).join(
            existing, "c_custkey", "left_anti"
        )
        self.customers.append(
            assign_surrogate_keys(
                new_customers, existing, "customer_key", ["c_custkey"]
            )
        )

    def cover_dates(self, orders: DataFrame) -> None:
        """Extend the calendar to cover the range of order dates."""
        min_date, max_date = orders.agg(
            F.min(_order_date()), F.max(_order_date())
        ).first()
        fill_calendar(self.dates, min_date, max_date)

    def add_orders(self, orders: DataFrame, batch: int) -> None:
        """Append a fact for each new order, quarantining orders with a missing or unknown customer or date."""
        new_orders = orders.join(
            self.facts.read(), "o_orderkey", "left_anti"
        ).withColumn("day", _order_date())
        orders_with_date_key = with_date_key(
            new_orders, "day", self.dates.read(), "date_key"
        )
        customers = self.customers.read().selectExpr(
            "c_custkey AS o_custkey", "customer_key"
        )
        rejection_rules = {
            "no_order_date": isnull("day"),
            "outside_calendar": isnull("date_key"),
            "no_customer": isnull("o_custkey"),
            "unknown_customer": isnull("customer_key"),
        }
        validated = materialize(
            salted_join(
                orders_with_date_key,
                customers,
                ["o_custkey"],
                "left",
                ["o_orderkey"],
                count_in=orders,
            )
            .withColumn("batch", lit(batch))
            .select(
                *FACT_ORDERS_SCHEMA.names,
                first_matching_label(rejection_rules).alias("reason"),
            )
        )
        run_in_parallel(
            self.spark,
            lambda: self.facts.append(
                validated.filter(isnull("reason")).drop("reason")
            ),
            lambda: self.rejected.append(
                validated.filter(isnotnull("reason")).select(
                    REJECTED_ORDERS_SCHEMA.names
                )
            ),
        )


def orders_star_load(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(1998, 1, 1)
) -> DataFrame:
    """Load orders before ``cutoff_date``, then the full export, into the order star schema and return its facts."""
    customers, orders = read_tables(spark, data_dir, "customer", "orders")
    star = OrderStar(spark, Workspace(spark, "orders").path)
    run_in_parallel(
        spark, lambda: star.add_customers(customers), lambda: star.cover_dates(orders)
    )
    star.add_orders(orders.filter(_order_date() < cutoff_date), batch=1)
    star.add_orders(orders, batch=2)
    return star.facts.read()


def _order_date() -> Column:
    return col("o_orderdate").cast("date")
