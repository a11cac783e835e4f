"""Vocabulary, channel rules and thresholds the jobs are configured with.

The header words below decide how an export's columns are understood.  They are the labels
retail channels actually put in their exports (mostly Chinese); alias order is priority order.
"""

from __future__ import annotations

# Fact fields a header can map to, in the order the greedy mapping assigns them.
MAPPED_FIELDS = ["date", "sku_id", "sku_name", "city", "store",
                 "sales_qty", "sales_amount", "purchase_qty", "stock_qty"]

# Exact header aliases per field, highest priority first (compared after match_key cleaning).
FIELD_ALIASES = {
    "date": ["date", "日期", "销售日期", "交易日期", "业务日期", "业务时间", "统计日期", "下单时间",
             "完成时间", "账单生成时间", "约定到货日期", "要求到货日期", "采购日期", "day"],
    "sku_id": ["sku_id", "sku编码", "商品编码", "商品id", "前端商品编码", "后端商品编码", "货品id",
               "sku id", "货号", "商品69码", "商品条码", "sku"],
    "sku_name": ["sku_name", "sku名称", "商品名称", "品名", "商品", "货品名称"],
    "city": ["city", "城市", "区域", "子公司名称", "仓库所在城市", "公司名称"],
    "store": ["store", "门店", "经营店名称", "仓库", "物理仓", "入库机构部门"],
    "sales_qty": ["sales_qty", "销量", "销售数量", "销售件数", "商品销售量", "商品数量", "结算数量",
                  "qty"],
    "sales_amount": ["sales_amount", "销售额", "销售金额", "商品销售额", "含税金额", "结算金额",
                     "单据结算金额", "计划金额", "应付金额", "gmv", "amount"],
    "purchase_qty": ["purchase_qty", "采购数量", "采购件数", "确认数量", "送货数量", "实收数量",
                     "可供数量", "箱数", "订购数量", "下单数量", "采购量"],
    "stock_qty": ["stock_qty", "库存", "库存数量", "可售库存", "库存总数", "在库库存",
                  "补货可用在库库存", "前置站点库存数量", "大仓库存数量", "stock"],
}

# Substring keywords per field, used when no alias matches exactly.
FIELD_KEYWORDS = {
    "date": ["日期", "时间", "date", "day"],
    "sku_id": ["sku", "商品编码", "商品id", "货品id", "货号", "商品条码", "69码"],
    "sku_name": ["商品名称", "sku名称", "品名", "货品名称"],
    "city": ["城市", "区域", "子公司"],
    "store": ["门店", "经营店", "仓库", "物理仓"],
    "sales_qty": ["销量", "销售数量", "销售量", "商品数量", "结算数量"],
    "sales_amount": ["销售额", "销售金额", "含税金额", "结算金额", "成交金额", "gmv", "金额"],
    "purchase_qty": ["采购数量", "采购件数", "确认数量", "送货数量", "实收数量", "可供数量", "箱数",
                     "采购量"],
    "stock_qty": ["库存总数", "可售库存", "在库库存", "站点库存", "大仓库存", "库存数量", "剩余库存",
                  "库存"],
}

# Labels that name a measure; such a column never becomes a city or store.
MEASURE_LIKE_WORDS = ["库存", "数量", "销量", "销售额", "金额", "件数", "斤数", "满足率", "准时率",
                      "坏损率"]

# Cell texts that mean "no value" when judging how well a column is filled.
PLACEHOLDERS = ["", "--", "-", "—", "nan", "none", "null", "无", "n/a", "na"]

# Priority of SKU-like labels when a sparse SKU column is replaced; first substring hit wins.
SKU_LABEL_PRIORITY = [("商品编码", 120), ("货品id", 115), ("商品id", 105), ("skuid", 90),
                      ("sku编码", 85), ("商品条码", 70), ("69码", 65), ("sku", 55)]
SKU_FILL_THRESHOLD = 0.5

# Channels recognised in file names and channel columns, in matching order.
KNOWN_CHANNELS = ["盒马", "小象", "叮咚", "朴朴", "奥乐齐", "美团", "京东", "天猫", "抖音"]
HEMA = "盒马"
XIAOXIANG = "小象"

# Header signatures.  Hema: any of the first list, or 物理仓 and 货品id with 采购单号 or 入库机构部门.
HEMA_SIGNATURE_ANY = ["业务日期", "经营店名称", "供应商编码"]
HEMA_SIGNATURE_PAIR = ["物理仓", "货品id"]
HEMA_SIGNATURE_WITH = ["采购单号", "入库机构部门"]
XIAOXIANG_SIGNATURE_ANY = ["商品id", "商品合作模式", "前置站点库存数量", "门店/大仓名称", "skuid",
                           "约定到货日期"]
CHANNEL_COLUMN_LABELS = ["业态", "渠道"]

# Words that classify a file's data type from its header labels.
PURCHASE_WORDS = ["采购单号", "采购数量", "约定到货日期"]
SETTLEMENT_WORDS = ["对账单号", "结算金额", "含税金额"]
STOCK_WORD = "库存"
SALES_WORD = "销售"

# Stock components summed into one stock figure for the channel whose exports split it
# (warehouse, forward site, supplier-to-warehouse in transit, warehouse-to-store in transit).
STOCK_COMPONENTS = ["大仓库存数量", "前置站点库存数量", "供应商到大仓在途数量", "大仓到门店在途数量"]
STOCK_COMPONENTS_MIN = 2

# A store label of a real shop contains this character; others are depots.
SHOP_MARK = "店"

# Header search depth: first rows of a CSV file, first rows of each workbook sheet.
CSV_HEADER_ROWS = 8
SHEET_HEADER_ROWS = 12

# Upload intake.
MAX_UPLOAD_BYTES = 200 * 1024 * 1024
ACCEPTED_SUFFIXES = [".csv", ".xls", ".xlsx"]
INTAKE_KINDS = ["sales", "purchase", "auto"]

# Anomaly rules.
STOCKOUT_STOCK_MAX = 0
LOW_COVER_FACTOR = 2
LOW_COVER_FLOOR = 5
SALES_DROP_CHANGE = -0.3
SALES_SPIKE_CHANGE = 0.5
ISSUE_ACTIONS = {
    "stockout": "restock_now",
    "low_cover": "plan_replenishment",
    "sales_drop": "check_price_promotion_listing",
    "sales_spike": "check_cause_and_stock",
}
ISSUE_PRIORITY = {"stockout": ("P0", 1), "low_cover": ("P1", 2)}
DEFAULT_PRIORITY = ("P2", 3)
ACTION_LIMIT = 20

# Day-over-day classification of a channel's movement.
GROWTH_CHANGE = 0.2
DECLINE_CHANGE = -0.2

# Deal stages in funnel order.
STAGES = ["contact", "technical", "trial", "quote", "negotiation", "contract", "won", "lost"]
CLOSED_STAGES = ["won", "lost"]
UPCOMING_DAYS = 30

# Weather risk thresholds (degrees Celsius, km/h).
HEAT_RISK_C = 35.0
WIND_RISK_KMH = 62.0

# Weather codes and their labels.
WEATHER_CODES = {
    0: "clear", 1: "mostly clear", 2: "partly cloudy", 3: "overcast",
    45: "fog", 48: "rime fog",
    51: "light drizzle", 53: "drizzle", 55: "dense drizzle",
    61: "light rain", 63: "rain", 65: "heavy rain",
    80: "light showers", 81: "showers", 82: "violent showers",
    95: "thunderstorm", 96: "thunderstorm with light hail", 99: "thunderstorm with heavy hail",
}
WEATHER_DEFAULT = "changeable"

# Fixed holidays by month-day.
HOLIDAYS = {
    "01-01": "new_year", "02-14": "valentines_day", "03-08": "womens_day",
    "05-01": "labour_day", "06-01": "childrens_day", "10-01": "national_day",
    "11-11": "double_11", "12-12": "double_12", "12-25": "christmas",
}
MONTH_START_MAX_DAY = 3
MONTH_END_MIN_DAY = 25
