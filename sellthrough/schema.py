"""Column names and types of the fact table and its inputs."""

from pyspark.sql import types as T

# The fact table: one row per cleaned source row.  Flows add up over anything; stock_qty is a
# snapshot that adds across places but never across dates.
FACT_COLUMNS = [
    "file_id", "date", "channel", "source_file", "data_type", "sku_id", "sku_name", "city",
    "store", "sales_qty", "sales_amount", "purchase_qty", "stock_qty",
]
DIMENSIONS = ["channel", "source_file", "data_type", "sku_id", "sku_name", "city", "store"]
FLOWS = ["sales_qty", "sales_amount", "purchase_qty"]
MEASURES = FLOWS + ["stock_qty"]
# Columns that identify a row across files: everything but its lineage.
CONTENT_COLUMNS = [c for c in FACT_COLUMNS if c not in ("file_id", "source_file")]

MEASURE_TYPE = T.DecimalType(18, 4)
SUM_TYPE = T.DecimalType(28, 4)

FACT_SCHEMA = T.StructType(
    [T.StructField("file_id", T.LongType()), T.StructField("date", T.TimestampNTZType())]
    + [T.StructField(c, T.StringType()) for c in DIMENSIONS]
    + [T.StructField(c, MEASURE_TYPE) for c in MEASURES]
)

# Data types a fact row can carry.
SALES, SALES_INVENTORY, INVENTORY, PURCHASE, SETTLEMENT = (
    "sales", "sales_inventory", "inventory", "purchase", "settlement")
DATA_TYPES = [SALES, SALES_INVENTORY, INVENTORY, PURCHASE, SETTLEMENT]
SOLD_TYPES = [SALES, SALES_INVENTORY, SETTLEMENT]

# Sentinels filled in for blank dimensions.
ALL_REGIONS = "ALL_REGIONS"
ALL_STORES = "ALL_STORES"
TOTAL = "TOTAL"
UNKNOWN_CHANNEL = "UNKNOWN"
