"""Validation of landed rows into typed order-line values with messages.

All rules are column expressions over the whole landing table (one narrow
stage, no shuffle):

* text: null -> '', Unicode white space trimmed, cut to the declared width;
* numbers: blank -> 0; commas dropped; decimal syntax with digits of any script,
  exponent and '_' between digits; non-finite and out-of-range values are
  errors (value 0); rounded half away from zero to 2 places;
* ship time: four layouts; unset or invalid -> 1970-01-01 with a warning;
* required fields; profit from the amounts as written, rounded only afterwards;
  a stated profit (0 when blank or faulty) more than 0.05 away from it gives a warning.

Messages list parse errors in column order, then required-field errors in
column order, joined by '; '.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.decimals import classify, exact, number_text, rounded
from shoplens.functions.text import blank, clean_text
from shoplens.functions.times import parse_ship_time
from shoplens.schema import (
    DECIMAL_FIELDS,
    DECIMAL_LIMITS,
    DECIMAL_TYPES,
    DEFAULT_SHIP_TIME,
    LANDING_FIELDS,
    MSG_BAD_DATE,
    MSG_NOT_FINITE,
    MSG_NOT_NUMBER,
    MSG_OUT_OF_RANGE,
    MSG_REQUIRED,
    PROFIT_TOLERANCE,
    REQUIRED_FIELDS,
    TEXT_WIDTHS,
    WARN_NO_SHIP_TIME,
    WARN_PROFIT_MISMATCH,
)

ERROR_TEXT = {"not_number": MSG_NOT_NUMBER, "not_finite": MSG_NOT_FINITE, "out_of_range": MSG_OUT_OF_RANGE}
PROFIT_TERMS = ("share_receivable", "cost", "freight", "aux_material", "share_cost")  # the first less the others
VALIDATED_COLUMNS = ["batch_no", "row_no", *LANDING_FIELDS, "profit", "error_message", "warning_message"]


def _join(parts: list[Column]) -> Column:
    return F.array_join(F.array_compact(F.array(*parts)), "; ")


def validate(rows: DataFrame) -> DataFrame:
    """Typed values, profit, error and warning messages for every landed row.

    Built as a few chained projections (text and number cleaning, number
    classification, typed values, messages) so that each intermediate is
    computed once per row and the generated code stays small.
    """
    text_fields = [f for f in LANDING_FIELDS if f in TEXT_WIDTHS]
    # 1. cleaned text, trimmed number text, parsed time, blank flags of the raw cells
    s1 = rows.select(
        "batch_no", "row_no",
        *[clean_text(f, TEXT_WIDTHS[f]).alias(f) for f in text_fields],
        *[number_text(f).alias(f"_t_{f}") for f in DECIMAL_FIELDS],
        *[blank(f).alias(f"_b_{f}") for f in DECIMAL_FIELDS + ["ship_time"]],
        *[blank(f).alias(f"_b_{f}") for f in REQUIRED_FIELDS if f in TEXT_WIDTHS],
        parse_ship_time("ship_time").alias("_time"),
    )
    # 2. number classification
    classified = {f: classify(F.col(f"_t_{f}"), F.col(f"_b_{f}"), DECIMAL_LIMITS[f]) for f in DECIMAL_FIELDS}
    s2 = s1.select(
        "*",
        *[classified[f][0].alias(f"_w_{f}") for f in DECIMAL_FIELDS],
        *[classified[f][1].alias(f"_e_{f}") for f in DECIMAL_FIELDS],
    )
    # 3. typed values and profit
    s3 = s2.select(
        "*",
        *[rounded(F.col(f"_w_{f}"), F.col(f"_b_{f}"), F.col(f"_e_{f}"), DECIMAL_TYPES[f]).alias(f)
          for f in DECIMAL_FIELDS],
        F.coalesce(F.col("_time"), F.lit(DEFAULT_SHIP_TIME).cast("timestamp_ntz")).alias("ship_time"),
    )
    written = {f: exact(F.col(f"_w_{f}"), F.col(f"_b_{f}"), F.col(f"_e_{f}")) for f in (*PROFIT_TERMS, "excel_profit")}
    profit = written[PROFIT_TERMS[0]]
    for f in PROFIT_TERMS[1:]:
        profit = profit - written[f]
    s3 = s3.withColumn("_profit", profit)
    # 4. messages
    codes = F.create_map(*[x for k, v in ERROR_TEXT.items() for x in (F.lit(k), F.lit(v))])
    no_time = F.col("_time").isNull()
    errors: list[Column] = []
    for f in LANDING_FIELDS:
        if f in DECIMAL_FIELDS:
            e = F.col(f"_e_{f}")
            errors.append(F.when(e.isNotNull(), F.concat(F.lit(f), F.element_at(codes, e))))
        elif f == "ship_time":
            errors.append(F.when(~F.col("_b_ship_time") & no_time, F.lit(f + MSG_BAD_DATE)))
    for f in REQUIRED_FIELDS:
        if f == "ship_time":
            missing = no_time
        elif f in TEXT_WIDTHS:
            missing = F.col(f"_b_{f}") | (F.col(f) == "")
        else:
            missing = F.col(f"_b_{f}")
        errors.append(F.when(missing, F.lit(f + MSG_REQUIRED)))
    tolerance = F.lit(PROFIT_TOLERANCE).cast("decimal(4,2)")
    warnings = [
        F.when(no_time, F.lit(WARN_NO_SHIP_TIME)),
        F.when(F.abs(F.col("_profit") - written["excel_profit"]) > tolerance, F.lit(WARN_PROFIT_MISMATCH)),
    ]
    return s3.select(
        "batch_no", "row_no", *LANDING_FIELDS, F.col("_profit").try_cast("decimal(12,2)").alias("profit"),
        _join(errors).alias("error_message"), _join(warnings).alias("warning_message"),
    )


def validation_summary(validated: DataFrame) -> DataFrame:
    """Per batch: rows, failing rows, rows with warnings and clean rows."""
    err, warn = F.col("error_message") != "", F.col("warning_message") != ""
    return validated.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_if(err).cast("bigint").alias("failed_rows"),
        F.count_if(warn).cast("bigint").alias("warning_rows"),
        F.count_if(~err & ~warn).cast("bigint").alias("clean_rows"))


def error_rows(validated: DataFrame) -> DataFrame:
    """Per batch with errors: the first and the last row of the sheet that has one."""
    return validated.where("error_message <> ''").groupBy("batch_no").agg(
        F.min("row_no").alias("first_error_row"), F.max("row_no").alias("last_error_row"))


def validation_rule_counts(validated: DataFrame) -> DataFrame:
    """Per batch, message kind and message text: rows carrying it (once per row and message)."""
    msgs = validated.select("batch_no", "row_no", F.inline(F.array(
        F.struct(F.lit("error").alias("kind"), F.split("error_message", "; ").alias("messages")),
        F.struct(F.lit("warning").alias("kind"), F.split("warning_message", "; ").alias("messages")),
    ))).select("batch_no", "row_no", "kind", F.explode(F.array_distinct("messages")).alias("message"))
    return msgs.where(F.col("message") != "").groupBy("batch_no", "kind", "message").agg(
        F.count(F.lit(1)).alias("rows"))


def staging_preview(validated: DataFrame, n: int = 200) -> DataFrame:
    """Per batch the first ``n`` rows to review, failing rows first, receivers masked."""
    from shoplens.functions.text import masked_receivers
    from shoplens.operators.topk import top_k_per_group

    order = [(F.col("error_message") != "").desc(), F.col("row_no").asc()]
    picked = validated.select("batch_no", "row_no", "order_no", "customer_no", "product_no", "error_message",
                              "warning_message", "receiver_name", "receiver_phone", "receiver_address")
    ranked = top_k_per_group(picked, ["batch_no"], order, n, rank_col="position", salt_from=["row_no"])
    return ranked.select("batch_no", F.col("position").cast("int").alias("position"), "row_no", "order_no",
                         "customer_no", "product_no", "error_message", "warning_message", *masked_receivers())
