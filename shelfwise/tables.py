"""Stored tables by name under one base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "web_pages", "catalog_snapshot", "price_sheet", "seller_rules", "review_answers",
    "option_sheet", "app_screens", "search_titles", "step_log", "delivery_log",
    "laptops", "profile_sheet",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` (Parquet) from folder ``base``."""
    return spark.read.parquet(table_path(base, name))
