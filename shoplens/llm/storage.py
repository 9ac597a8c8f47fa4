"""Intermediate tables of corpus jobs, kept in the shared folder so that they outlive lost executors."""

from __future__ import annotations

import gc
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import shared_dir


_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def new_path(spark: SparkSession, label: str) -> str:
    """A path below the shared folder that nothing uses yet."""
    return f"{shared_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame once as Parquet and return the table read back, so later steps never compute it again.

    Spark deletes the shuffle files of a finished step only when the driver collects its garbage, which may be long after
    the disks are full; so that is asked for here.
    """
    spark, schema = df.sparkSession, df.schema
    path = new_path(spark, label)
    df.write.parquet(path)
    del df
    gc.collect()
    spark.sparkContext._jvm.System.gc()
    table = spark.read.schema(schema).parquet(path)
    _paths[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` returned and that nothing will read again."""
    for table in tables:
        jvm = table.sparkSession.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(_paths.pop(table))
        path.getFileSystem(table.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def row_key(id_col: str, text_col: str) -> Column:
    """A key that is never null: ``id``, and for rows without one the digest of their ``text``, so that only copies share a key."""
    missing = F.when(F.col(id_col).isNull(), F.md5(F.col(text_col)))
    return F.struct(F.col(id_col).alias("id"), missing.alias("text"))
