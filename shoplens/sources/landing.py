"""Landed spreadsheet files and their rows.

Every landed file is one import batch: ``landing_files`` holds one row per file
with its header line, ``landing_rows`` the cells of its rows keyed by field
name (a column whose header the file lacks is null).  A file that misses a
mandatory header is rejected as a whole; blank sheet lines are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.text import blank, strip_ws
from shoplens.schema import HEADER_FIELDS, LANDING_FIELDS, MANDATORY_HEADERS
from shoplens.session import shared_dir


def header_findings(files: DataFrame) -> DataFrame:
    """One row per file and mandatory header it lacks (headers compared after trimming)."""
    trimmed = F.transform(F.col("headers"), lambda h: strip_ws(h))
    mandatory = F.array(*[F.lit(h) for h in MANDATORY_HEADERS])
    return files.select("batch_no", F.explode(F.array_except(mandatory, F.coalesce(trimmed, F.array().cast(
        "array<string>")))).alias("missing_header"))


def accepted_files(files: DataFrame) -> DataFrame:
    """Files carrying every mandatory header."""
    return files.join(header_findings(files).select("batch_no").distinct(), "batch_no", "left_anti")


def non_blank() -> F.Column:
    cond = F.lit(False)
    for f in LANDING_FIELDS:
        cond = cond | ~blank(f)
    return cond


def landed_rows(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows of accepted files, without blank sheet lines."""
    ok = accepted_files(files).select("batch_no")
    return rows.where(non_blank()).join(ok, "batch_no", "left_semi")


def csv_records(text: DataFrame, file: list[str]) -> DataFrame:
    """The records of CSV files, numbered from 1 in file order, blank ones included.

    ``text`` has the lines (``value``) of each file (known by the columns ``file``), the ``block`` they were read from and an
    ``at`` that grows within it.  A line belongs to the record before it if that has an open quote.  Whether a quote is open
    is first summed up within each block and then over the few blocks of a file, so large files are read by many tasks.
    """
    key = [*file, "block"]
    odd = ((F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))) % 2).cast("long")
    before = Window.partitionBy(*key).orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    lines = text.withColumn("odd", odd).withColumn("open", F.coalesce(F.sum("odd").over(before), F.lit(0)) % 2)
    earlier = Window.partitionBy(*file).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy(*key).agg(
        (F.sum("odd") % 2).alias("odd"), F.count_if(F.col("open") == 0).alias("closed"), F.count_if(F.col("open") == 1).alias("opened"))
    blocks = blocks.withColumn("turn", F.coalesce(F.sum("odd").over(earlier), F.lit(0)) % 2)
    starts = F.when(F.col("turn") == 0, F.col("closed")).otherwise(F.col("opened"))
    blocks = blocks.select(*key, "turn", F.coalesce(F.sum(starts).over(earlier), F.lit(0)).alias("first"))
    begins = (F.col("open") == F.col("turn")).cast("long")
    up_to = Window.partitionBy(*key).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    placed = lines.join(blocks, key).withColumn("record", F.col("first") + F.sum(begins).over(up_to))
    parts = F.transform(F.sort_array(F.collect_list(F.struct("block", "at", "value"))), lambda p: p["value"])
    joined = placed.groupBy(*file, "record").agg(F.array_join(parts, "\n").alias("value"))
    ends = F.when(F.endswith("value", F.lit("\r")), F.substring("value", F.lit(1), F.length("value") - 1)).otherwise(F.col("value"))
    return joined.withColumn("value", ends)


FILE_COLUMNS = ["batch_no", "file_name", "import_user", "uploaded_at"]


def read_landing_csv(spark: SparkSession, folder: str, import_user: str = "") -> tuple[DataFrame, DataFrame]:
    """Read landed CSV sheets (UTF-8, header line first) into ``(landing_files, landing_rows)``.

    Every file is one batch.  Files lie either right in ``folder``, named after their batch, or in folders that say what is
    known of them: ``batch_no=…/file_name=…/import_user=…/uploaded_at=…/``, each part optional but the first.

    Columns are matched by header name in any order; unknown headers are ignored and absent ones stay null.  Cells are
    taken as they are, with quotes, commas, line breaks and outer spaces.  ``row_no`` is the number of the record in its
    file, where the header is record 1 and blank records count.
    """
    found = spark.read.text(folder)
    known = [c for c in found.columns if c != "value"]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ["value", *known]])  # a batch number is no integer
    text = spark.read.schema(schema).option("lineSep", "\n").text(folder)
    name = F.url_decode(F.replace(F.element_at(F.split("_metadata.file_path", "/"), -1), F.lit("+"), F.lit("%2B")))
    described = {
        "batch_no": F.regexp_replace(name, r"\.[^.]*$", ""), "file_name": name, "import_user": F.lit(import_user),
        "uploaded_at": F.col("_metadata.file_modification_time").cast("timestamp_ntz")}
    described |= {c: F.coalesce(c, F.lit("")) for c in FILE_COLUMNS if c in known}
    records = csv_records(text.select(
        *[described[c].cast("string").alias(c) for c in FILE_COLUMNS], F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), "value"), FILE_COLUMNS)
    shared_dir(spark)
    records = records.checkpoint()  # put together once; headers, files and rows all read them

    heads = records.where("record = 1").select(*FILE_COLUMNS, F.ltrim("value", F.lit("\ufeff")).alias("value"))
    widest = heads.agg(F.max(F.length("value") - F.length(F.replace("value", F.lit(","), F.lit(""))))).first()[0]
    columns = [f"c{i}" for i in range((widest or 0) + 1)]
    parsed = F.from_csv("value", ", ".join(f"{c} string" for c in columns), {"quote": '"', "escape": '"'})
    cells = F.array(*[F.col("cells")[c] for c in columns])

    headers = F.transform(cells, lambda h: strip_ws(F.coalesce(h, F.lit(""))))
    files = heads.withColumn("cells", parsed).select(
        "batch_no", "file_name", "import_user", F.col("uploaded_at").cast("timestamp_ntz").alias("uploaded_at"), headers.alias("headers"))
    rows = records.where("record > 1").withColumn("cells", parsed).select("batch_no", "record", cells.alias("cells"))
    field = {f: F.get("cells", F.array_position("headers", F.lit(h)).cast("int") - 1).alias(f) for h, f in HEADER_FIELDS}
    return files, rows.join(files.select("batch_no", "headers"), "batch_no").select(
        "batch_no", F.col("record").cast("int").alias("row_no"), *[field[f] for f in LANDING_FIELDS])
