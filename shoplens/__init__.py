"""shoplens: order-line analytics of an e-commerce back office on Spark.

Landed spreadsheet rows are validated, fingerprinted and committed to a
month-partitioned order-line fact; monthly and daily aggregate tables are kept
for the touched months; KPIs, rankings, risk lists, free dimension × metric
queries, row-level security by department, platform and shop, masking and safe
exports are DataFrame operators over those tables.
"""

__version__ = "0.1.0"
