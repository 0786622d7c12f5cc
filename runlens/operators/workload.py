"""Staging models for the monitored point-of-sale workload."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from runlens.functions.times import period_start


def stage_franchise(franchise: DataFrame) -> DataFrame:
    """Stage franchises with the owner's full name, which is null if either name part is null."""
    return franchise.select(
        "franchise_id",
        concat("first_name", lit(" "), "last_name").alias("franchise_owner_name"),
        col("city").alias("franchise_city"),
        col("country").alias("franchise_country"),
        col("e_mail").alias("franchise_email"),
    )


def stage_order_header(orders: DataFrame) -> DataFrame:
    """Stage orders with a positive total and add the order month."""
    return orders.filter("order_total > 0").select(
        "order_id",
        "truck_id",
        "location_id",
        "customer_id",
        "order_channel",
        "order_ts",
        period_start(col("order_ts"), "month")
        .cast("timestamp_ntz")
        .alias("order_month"),
        "order_amount",
        "order_total",
    )
