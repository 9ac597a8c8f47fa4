"""Data contract of the order-line warehouse.

Column lists, text widths, decimal types and the spreadsheet header names of
the landing files.  Every job reads its column names from here, so that the
fact, the landing rows and the aggregate tables agree on one contract.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Spreadsheet header -> field name of an order-line landing file, in the
# column order of the template sheet.  "货品分类" is the only optional header.
HEADER_FIELDS: list[tuple[str, str]] = [
    ("商品链接Id", "link_id"),
    ("商品链接SkuId", "sku_id"),
    ("订单来源", "order_source"),
    ("客户编号", "customer_no"),
    ("客户名称", "customer_name"),
    ("渠道分类", "dept"),
    ("渠道平台", "platform"),
    ("销售渠道", "shop_name"),
    ("订单编号", "order_no"),
    ("网店订单号（新）", "original_order_no"),
    ("物流公司", "logistics_type"),
    ("物流单号", "logistics_no"),
    ("收货人", "receiver_name"),
    ("地址", "receiver_address"),
    ("电话", "receiver_phone"),
    ("大类", "category"),
    ("货品分类", "product_classification"),
    ("货品名称", "product_name"),
    ("货品编号", "product_no"),
    ("单位", "unit"),
    ("数量", "qty"),
    ("销售额", "share_receivable"),
    ("省", "province"),
    ("市", "city"),
    ("县", "district"),
    ("发货时间", "ship_time"),
    ("成本金额", "cost"),
    ("快递费", "express_fee"),
    ("物流费", "logistics_fee"),
    ("运费", "freight"),
    ("辅料费用", "aux_material"),
    ("分摊费用", "share_cost"),
    ("利润", "excel_profit"),
]
OPTIONAL_HEADERS = {"货品分类"}
MANDATORY_HEADERS = [h for h, _ in HEADER_FIELDS if h not in OPTIONAL_HEADERS]

# Cell columns of landing_rows, in sheet column order.
LANDING_FIELDS = [f for _, f in HEADER_FIELDS]

# Widths (in characters) of the text fields; longer text is cut on import.
TEXT_WIDTHS: dict[str, int] = {
    "link_id": 64,
    "sku_id": 64,
    "order_source": 32,
    "customer_no": 32,
    "customer_name": 64,
    "dept": 32,
    "platform": 32,
    "shop_name": 64,
    "order_no": 128,
    "original_order_no": 512,
    "logistics_type": 32,
    "logistics_no": 64,
    "receiver_name": 32,
    "receiver_address": 512,
    "receiver_phone": 32,
    "category": 32,
    "product_classification": 64,
    "product_name": 255,
    "product_no": 64,
    "unit": 16,
    "province": 32,
    "city": 64,
    "district": 64,
}
TEXT_FIELDS = [f for f in LANDING_FIELDS if f in TEXT_WIDTHS]

# Decimal fields of a landing row and the largest absolute value each may hold.
QTY_LIMIT = "99999999.99"
MONEY_LIMIT = "9999999999.99"
DECIMAL_FIELDS = [
    "qty",
    "share_receivable",
    "cost",
    "express_fee",
    "logistics_fee",
    "freight",
    "aux_material",
    "share_cost",
    "excel_profit",
]
DECIMAL_LIMITS = {f: (QTY_LIMIT if f == "qty" else MONEY_LIMIT) for f in DECIMAL_FIELDS}
DECIMAL_TYPES = {f: (T.DecimalType(10, 2) if f == "qty" else T.DecimalType(12, 2)) for f in DECIMAL_FIELDS}

# Fields a landing row must carry (in sheet column order).
REQUIRED_FIELDS = [
    f
    for f in LANDING_FIELDS
    if f
    in {
        "order_no",
        "customer_no",
        "dept",
        "platform",
        "shop_name",
        "product_no",
        "ship_time",
        "share_receivable",
        "cost",
        "excel_profit",
    }
]

# Validation messages: "<field>" + suffix for field errors.
MSG_NOT_NUMBER = "不是有效数字"
MSG_NOT_FINITE = "必须是有限数字"
MSG_OUT_OF_RANGE = "超出数据库可保存范围"
MSG_BAD_DATE = "不是有效日期"
MSG_REQUIRED = "不能为空"
WARN_NO_SHIP_TIME = "发货时间为空，已按 1970-01-01 保存"
WARN_PROFIT_MISMATCH = "Excel利润与系统计算利润不一致"
PROFIT_TOLERANCE = "0.05"
DEFAULT_SHIP_TIME = "1970-01-01 00:00:00"

# The 32 business fields an order line shares with a landing row (every
# landing field but the stated profit), in sheet column order.
BUSINESS_FIELDS = [f for f in LANDING_FIELDS if f != "excel_profit"]

MONEY_FIELDS = ["share_receivable", "cost", "express_fee", "logistics_fee", "freight", "aux_material", "share_cost"]

# Types of the 32 business fields of an order line.
def business_type(field: str) -> T.DataType:
    if field == "ship_time":
        return T.TimestampNTZType()
    if field in DECIMAL_TYPES:
        return DECIMAL_TYPES[field]
    return T.StringType()


# Columns of the order-line fact table, in table order.
FACT_COLUMNS: list[tuple[str, T.DataType]] = (
    [("line_id", T.LongType()), ("batch_no", T.StringType())]
    + [(f, business_type(f)) for f in BUSINESS_FIELDS]
    + [("profit", T.DecimalType(12, 2)), ("create_time", T.TimestampNTZType()), ("is_deleted", T.BooleanType())]
)
FACT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FACT_COLUMNS])

# Sum type of aggregate measures.
SUM_TYPE = T.DecimalType(20, 2)

# Declared columns and widths per table, used by the contract report.
DECLARED_COLUMNS: dict[str, dict[str, int | None]] = {
    "order_lines": {n: TEXT_WIDTHS.get(n) for n, _ in FACT_COLUMNS},
    "landing_rows": {"batch_no": None, "row_no": None, **{f: TEXT_WIDTHS.get(f) for f in LANDING_FIELDS}},
}

# Scope types of row-level security and the fact column each restricts.
SCOPE_TYPES = ("dept", "platform", "shop")
SCOPE_COLUMNS = {"dept": "dept", "platform": "platform", "shop": "shop_name"}

# Batch statuses in lifecycle order; a later status wins a tie on event time.
STATUS_ORDER = ["processing", "validated", "failed", "committing", "committed"]

# Seed roles every installation carries.
SEED_ROLES = ["admin", "importer", "analyst", "viewer"]
