"""Queries on customers, payments and parts. Each order corresponds to a single payment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.joins import lookup
from martwright.operators.profiling import count_rows
from martwright.operators.ranking import first_unequal_pairs, number_rows, top_k
from martwright.plans.sales.transfer import TABLES
from martwright.sources.tables import read_table


def read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the orders table with its columns renamed to the payment schema."""
    return read_table(spark, data_dir, "orders").select(
        F.col("o_orderkey").alias("payment_id"),
        F.col("o_custkey").alias("customer_id"),
        F.col("o_orderdate").alias("payment_date"),
        F.col("o_totalprice").alias("amount"),
    )


def read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer").select(
        F.col("c_custkey").alias("customer_id"),
        F.col("c_name").alias("customer_name"),
        F.col("c_nationkey").alias("nation_id"),
    )


def count_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each table in the sales database."""
    return count_rows({name: read_table(spark, data_dir, name) for name in TABLES})


def largest_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 largest payments that have an amount above 2 and a matching customer."""
    payments = read_payments(spark, data_dir).where(F.col("amount") > 2)
    customer_payments = lookup(
        payments, read_customers(spark, data_dir), "customer_id"
    ).select("payment_id", "customer_id", "customer_name", "amount", "payment_date")
    return top_k(customer_payments, [F.desc("amount"), "payment_id"], 10)


def customer_payment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's payments, numbered and sorted by date with nulls first."""
    payments = read_payments(spark, data_dir).where(F.col("customer_id").isNotNull())
    return (
        number_rows(
            payments, ["customer_id"], ["payment_date", "payment_id"], "payment_no"
        )
        .select("payment_id", "customer_id", "payment_no", "payment_date", "amount")
        .orderBy("customer_id", "payment_no")
    )


def customers_of_nation(
    spark: SparkSession, data_dir: str, nation: str = "NATION_7"
) -> DataFrame:
    """Return the customers in the given nation, sorted by name."""
    nations = read_table(spark, data_dir, "nation").where(F.col("n_name") == nation)
    nations = nations.select(
        F.col("n_nationkey").alias("nation_id"), F.col("n_name").alias("nation")
    )
    return lookup(read_customers(spark, data_dir), nations, "nation_id").orderBy(
        "customer_name", "customer_id"
    )


def equal_size_part_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 10 pairs of parts with the same size and different names, sorted by ascending size.

    Pairs are ordered, so (a, b) and (b, a) count separately.
    """
    parts = read_table(spark, data_dir, "part").select(
        F.col("p_size").alias("size"),
        F.col("p_name").alias("name"),
        F.col("p_partkey").alias("partkey"),
    )
    return first_unequal_pairs(parts, group="size", value="name", key="partkey", k=10)
