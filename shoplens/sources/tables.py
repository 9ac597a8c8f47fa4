"""Readers of the warehouse tables.

A warehouse folder holds one Parquet dataset per table, named ``<table>.parquet``.
Readers only declare scans; filters and projections applied later are pushed
into the Parquet reader by Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "order_lines",
    "landing_rows",
    "landing_files",
    "batch_events",
    "staff_accounts",
    "staff_role_links",
    "access_roles",
    "role_scopes",
    "questions",
)


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one table of the warehouse folder ``base``."""
    return spark.read.parquet(table_path(base, name))


def order_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "order_lines")
