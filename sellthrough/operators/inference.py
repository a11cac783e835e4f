"""Profiling landing files: header row, column meanings, channel, data type, validation.

Input is a grid: one row per sheet row, ``(file_id, sheet_no, row_no, cells)``.  Only the first
rows of each sheet are header candidates, so the mapping logic (higher-order functions over a
small label array) runs on a handful of rows per file; data rows are touched only by
column-wise aggregates (fill ratios) and by the final projection.  Every result is a small
per-file table that is joined back to the grid on ``file_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from sellthrough import config
from sellthrough.functions.numeric import to_measure
from sellthrough.functions.text import clean_text, match_key, py_match_key
from sellthrough.operators.ledger import suffix
from sellthrough.schema import DATA_TYPES, PURCHASE, SALES, SALES_INVENTORY, SETTLEMENT, INVENTORY

QTY_FIELDS = ["sales_qty", "purchase_qty", "stock_qty"]


def _lits(values) -> Column:
    return F.array(*[F.lit(v) for v in values])


def _sql_str(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_array(values) -> str:
    return "array(" + ", ".join(_sql_str(v) for v in values) + ")"


def clean_labels(cells: Column) -> Column:
    return F.transform(cells, lambda c: F.coalesce(match_key(c), F.lit("")))


def column_mapping_sql(labels: str = "labels") -> str:
    """The greedy mapping as one SQL expression over an array column of cleaned labels.

    Generated once from the vocabulary and parsed by Spark in a single call.
    """
    specs = ", ".join(
        "named_struct('aliases', {a}, 'keywords', {k}, 'place', {p})".format(
            a=_sql_array([py_match_key(x) for x in config.FIELD_ALIASES[f]]),
            k=_sql_array(config.FIELD_KEYWORDS[f]),
            p="true" if f in ("city", "store") else "false")
        for f in config.MAPPED_FIELDS)
    idx = f"if(size({labels}) > 0, sequence(0, size({labels}) - 1), cast(array() as array<int>))"
    used = "array_compact(acc)"
    label_i = f"coalesce(get({labels}, i), '')"
    alias_pick = (f"get(filter(transform(spec.aliases, a -> array_max(filter({idx}, i -> {label_i} = a))), "
                  f"p -> p is not null and not array_contains({used}, p)), 0)")
    scores = (f"transform({idx}, i -> case when array_contains({used}, i) then -1 "
              f"when spec.place and exists({_sql_array(config.MEASURE_LIKE_WORDS)}, h -> contains({label_i}, h)) then 0 "
              f"else size(filter(spec.keywords, k -> contains({label_i}, k))) end)")
    kw_pick = (f"if(array_max({scores}) > 0, "
               f"cast(array_position({scores}, array_max({scores})) - 1 as int), cast(null as int))")
    fold = (f"aggregate(array({specs}), cast(array() as array<int>), "
            f"(acc, spec) -> concat(acc, array(coalesce({alias_pick}, {kw_pick}))))")
    return (f"map_filter(map_from_arrays({_sql_array(config.MAPPED_FIELDS)}, {fold}), "
            f"(k, v) -> v is not null)")


def column_mapping_expr(labels: str = "labels") -> Column:
    """Greedy mapping of cleaned header labels to fact fields, as ``map<field, position>``.

    Fields are assigned in order, each column at most once.  A field takes the column whose
    label equals its highest-priority alias (the last such column when labels repeat), unless
    that column is already taken; otherwise the unused column with the most keyword hits (the
    leftmost on ties, and only with at least one hit).  Measure-like labels never become a city
    or store.  One ``aggregate`` fold carries the positions picked so far from field to field.
    """
    return F.expr(column_mapping_sql(labels))


def header_score(mapping: Column) -> Column:
    """Mapped fields, +2 with a date, +2 with a sales or purchase quantity."""
    def has(field):
        return F.map_contains_key(mapping, field)

    return (F.size(mapping) + F.when(has("date"), 2).otherwise(0)
            + F.when(has("sales_qty") | has("purchase_qty"), 2).otherwise(0)).cast("int")


def file_kinds(ledger: DataFrame) -> DataFrame:
    """Per file: name, stem, whether it is a workbook, and its header search depth."""
    sfx = suffix(F.col("file_name"))
    base = F.regexp_extract("file_name", r"([^/]*)$", 1)
    stem = F.when(sfx != "", F.expr("substring(regexp_extract(file_name, '([^/]*)$', 1), 1, "
                                    "length(regexp_extract(file_name, '([^/]*)$', 1)) - "
                                    "length(regexp_extract(regexp_extract(file_name, '([^/]*)$', 1), "
                                    "'(?s)^.+(\\\\.[^.]*)$', 1)))")).otherwise(base)
    workbook = sfx != ".csv"
    return ledger.select(
        "file_id", "file_name", "upload_kind", "size_bytes", stem.alias("stem"),
        workbook.alias("is_workbook"),
        F.when(workbook, config.SHEET_HEADER_ROWS).otherwise(config.CSV_HEADER_ROWS).alias("depth"))


def header_candidates(grid: DataFrame, kinds: DataFrame) -> DataFrame:
    """Each candidate header row with its labels, mapping and score."""
    rows = (grid.join(kinds.select("file_id", "is_workbook", "depth"), "file_id")
            .filter((F.col("row_no") < F.col("depth")) & (F.col("is_workbook") | (F.col("sheet_no") == 0))))
    labels = clean_labels(F.col("cells"))
    mapping = column_mapping_expr("labels")
    return (rows.select("file_id", "sheet_no", "row_no", "cells", labels.alias("labels"))
            .withColumn("mapping", mapping)
            .withColumn("score", header_score(F.col("mapping"))))


def header_detect(grid: DataFrame, kinds: DataFrame) -> DataFrame:
    """Per file the winning header: highest score, then earliest sheet, then earliest row."""
    cands = header_candidates(grid, kinds)
    best = F.max_by(F.struct("sheet_no", "row_no", "score", "cells", "labels", "mapping"),
                    F.struct("score", -F.col("sheet_no"), -F.col("row_no")))
    return (cands.groupBy("file_id").agg(best.alias("_h"))
            .select("file_id", "_h.sheet_no", F.col("_h.row_no").alias("header_row"), "_h.score",
                    F.col("_h.cells").alias("header"), "_h.labels", "_h.mapping"))


def data_rows(grid: DataFrame, headers: DataFrame) -> DataFrame:
    """Rows below each file's header on the header's sheet."""
    h = headers.select("file_id", "sheet_no", "header_row")
    return (grid.join(h, ["file_id", "sheet_no"])
            .filter(F.col("row_no") > F.col("header_row")).drop("header_row"))


def column_fill_ratio(grid: DataFrame, headers: DataFrame) -> DataFrame:
    """Per file and header column: real values / non-null cells below the header (0 if none)."""
    placeholders = _lits([p for p in config.PLACEHOLDERS])
    cells = data_rows(grid, headers).select("file_id", F.posexplode("cells").alias("col", "value"))
    stats = (cells.filter(F.col("value").isNotNull()).groupBy("file_id", "col").agg(
        F.count("*").alias("non_null"),
        F.count_if(~F.array_contains(placeholders, match_key(F.col("value")))).alias("meaningful")))
    cols = headers.select("file_id", F.posexplode("labels").alias("col", "label"))
    return (cols.join(stats, ["file_id", "col"], "left")
            .select("file_id", F.col("col").cast("int").alias("col"), "label",
                    F.coalesce(F.col("non_null"), F.lit(0)).alias("non_null"),
                    F.coalesce(F.try_divide(F.col("meaningful").cast("double"), F.col("non_null")),
                               F.lit(0.0)).alias("ratio")))


def data_type_expr(labels: Column) -> Column:
    """Classify from label words: purchase, settlement, sales_inventory, inventory or sales."""
    def any_has(words):
        return F.exists(labels, lambda l: F.exists(_lits(words), lambda w: l.contains(w)))
    return (F.when(any_has(config.PURCHASE_WORDS), PURCHASE)
            .when(any_has(config.SETTLEMENT_WORDS), SETTLEMENT)
            .when(any_has([config.STOCK_WORD]) & any_has([config.SALES_WORD]), SALES_INVENTORY)
            .when(any_has([config.STOCK_WORD]), INVENTORY).otherwise(SALES))


def _sku_priority(label: Column) -> Column:
    out = F.lit(0)
    for word, score in reversed(config.SKU_LABEL_PRIORITY):
        out = F.when(label.contains(word), score).otherwise(out)
    return out


def mapping_refine(headers: DataFrame, ratios: DataFrame) -> DataFrame:
    """Replace a sparse SKU column and strip sales, amount and stock from purchase files.

    When the mapped SKU column (or none) has a fill ratio below 0.5, the best SKU-like column
    not used by another field wins by (fill ratio, label priority, leftmost).  Adds
    ``data_type`` and the refined ``mapping``.
    """
    sku_aliases = _lits([py_match_key(a) for a in config.FIELD_ALIASES["sku_id"]])
    sku_words = _lits(config.FIELD_KEYWORDS["sku_id"])
    h = headers.withColumn("data_type", data_type_expr(F.col("labels")))
    others = F.map_values(F.map_filter("mapping", lambda k, v: k != "sku_id"))
    looks_like_sku = (F.exists(sku_words, lambda w: F.col("label").contains(w))
                      | F.array_contains(sku_aliases, F.col("label")))
    cands = (ratios.join(h.select("file_id", others.alias("_others")), "file_id")
             .filter(looks_like_sku & ~F.array_contains("_others", F.col("col")) & (F.col("ratio") > 0))
             .groupBy("file_id").agg(F.max_by("col", F.struct(
                 "ratio", _sku_priority(F.col("label")), -F.col("col"))).alias("_best")))
    current = ratios.select(F.col("file_id").alias("_file"), F.col("col").alias("_cur_col"), F.col("ratio").alias("_cur_ratio"))
    cur_col = F.try_element_at("mapping", F.lit("sku_id"))
    x = (h.join(cands, "file_id", "left")
         .join(current, (F.col("file_id") == F.col("_file")) & (cur_col == F.col("_cur_col")), "left")
         .drop("_file"))
    sparse = F.coalesce(F.col("_cur_ratio"), F.lit(0.0)) < config.SKU_FILL_THRESHOLD
    replaced = F.when(sparse & F.col("_best").isNotNull(),
                      F.map_concat(F.map_filter("mapping", lambda k, v: k != "sku_id"),
                                   F.create_map(F.lit("sku_id"), F.col("_best")))).otherwise(F.col("mapping"))
    stripped = F.when(F.col("data_type") == PURCHASE,
                      F.map_filter(replaced, lambda k, v: ~k.isin("sales_qty", "sales_amount", "stock_qty"))
                      ).otherwise(replaced)
    return x.withColumn("mapping", stripped).drop("_best", "_cur_col", "_cur_ratio")


def channel_infer(profiles: DataFrame, grid: DataFrame, kinds: DataFrame) -> DataFrame:
    """Channel per file: name, header signature, channel-column values, else the file stem."""
    labels = F.col("labels")

    def has(word):
        return F.array_contains(labels, py_match_key(word))

    def any_of(words):
        return F.arrays_overlap(labels, _lits([py_match_key(w) for w in words]))

    stem = match_key(F.col("stem"))
    by_name = None
    for ch in reversed(config.KNOWN_CHANNELS):
        by_name = F.when(stem.contains(py_match_key(ch)), F.lit(ch)).otherwise(
            by_name if by_name is not None else F.lit(None).cast("string"))
    pair = config.HEMA_SIGNATURE_PAIR
    hema = any_of(config.HEMA_SIGNATURE_ANY) | (
        has(pair[0]) & has(pair[1]) & (has(config.HEMA_SIGNATURE_WITH[0]) | has(config.HEMA_SIGNATURE_WITH[1])))
    xiao = any_of(config.XIAOXIANG_SIGNATURE_ANY)
    by_values = _channel_from_values(profiles, grid)
    p = profiles.join(kinds.select("file_id", "stem"), "file_id", "left").join(by_values, "file_id", "left")
    channel = (F.coalesce(by_name, F.when(hema, config.HEMA).when(xiao, config.XIAOXIANG),
                          F.col("_value_channel"), F.col("stem"), F.lit("UNKNOWN")))
    return p.withColumn("channel", channel).drop("stem", "_value_channel")


def _channel_from_values(profiles: DataFrame, grid: DataFrame) -> DataFrame:
    """The first known channel that any value of any channel column names, per file."""
    labelled = F.transform("labels", lambda label, at: F.when(
        F.array_contains(_lits(config.CHANNEL_COLUMN_LABELS), label), at))
    heads = (profiles.select("file_id", "sheet_no", "header_row", F.array_compact(labelled).alias("_at"))
             .filter(F.size("_at") > 0))
    values = (grid.join(heads, ["file_id", "sheet_no"]).filter(F.col("row_no") > F.col("header_row"))
              .select("file_id", F.concat_ws("\n", F.transform("_at", lambda at: F.get("cells", at))).alias("_text")))
    named = [F.when(F.bool_or(F.col("_text").contains(channel)), F.lit(channel)) for channel in config.KNOWN_CHANNELS]
    return values.groupBy("file_id").agg(F.coalesce(*named).alias("_value_channel"))


def file_profile(grid: DataFrame, ledger: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Per file: header position, channel, data type, data rows, mapping and unmet needs.

    ``missing`` lists 'date' when no date column is mapped and 'quantity' when none of the
    sales, purchase or stock quantities is.  ``headers`` (from ``header_detect``) may be passed
    in already computed, e.g. read back from storage, so it is not planned several times.
    """
    kinds = file_kinds(ledger)
    headers = headers if headers is not None else header_detect(grid, kinds)
    ratios = column_fill_ratio(grid, headers)
    refined = mapping_refine(headers, ratios)
    rows = (data_rows(grid, headers.select("file_id", "sheet_no", "header_row"))
            .groupBy("file_id").agg(F.count("*").alias("rows")))
    m = F.col("mapping")
    missing = F.array_compact(F.array(
        F.when(~F.map_contains_key(m, "date"), F.lit("date")),
        F.when(~F.exists(_lits(QTY_FIELDS), lambda f: F.map_contains_key(m, f)), F.lit("quantity"))))
    return (channel_infer(refined, grid, kinds).join(rows, "file_id", "left")
            .select("file_id", "sheet_no", "header_row", "header", "labels", "channel", "data_type",
                    F.coalesce(F.col("rows"), F.lit(0)).alias("rows"), "mapping",
                    F.size("mapping").alias("mapped_count"), missing.alias("missing")))


def intake_kind_check(profiles: DataFrame, ledger: DataFrame) -> DataFrame:
    """Reject files whose declared intake kind contradicts the inferred data type."""
    declared = F.when(F.col("upload_kind").isin(config.INTAKE_KINDS), F.col("upload_kind")).otherwise("auto")
    x = profiles.join(ledger.select("file_id", "upload_kind"), "file_id", "left") \
        .withColumn("declared_kind", declared)
    error = (F.when((F.col("declared_kind") == "purchase") & (F.col("data_type") != PURCHASE),
                    "declared_purchase_not_purchase")
             .when((F.col("declared_kind") == "sales") & (F.col("data_type") == PURCHASE),
                   "declared_sales_is_purchase"))
    return x.withColumn("kind_error", error).drop("upload_kind")


def mapping_validate(profiles: DataFrame, overrides: DataFrame | None = None) -> DataFrame:
    """Apply whole-mapping overrides per file, then reject broken mappings.

    Errors in order: a column mapped to two fields, no date, no quantity of any kind.
    ``overrides`` has ``file_id`` and ``mapping`` (map<string,int>).
    """
    x = profiles
    if overrides is not None:
        o = overrides.select("file_id", F.col("mapping").alias("_override"))
        x = x.join(o, "file_id", "left").withColumn(
            "mapping", F.coalesce(F.col("_override"), F.col("mapping"))).drop("_override")
    m = F.col("mapping")
    vals = F.map_values(m)
    error = (F.when(F.size(F.array_distinct(vals)) != F.size(vals), "column_mapped_twice")
             .when(~F.map_contains_key(m, "date"), "no_date")
             .when(~F.exists(_lits(QTY_FIELDS), lambda f: F.map_contains_key(m, f)), "no_quantity"))
    return x.withColumn("mapping_error", error)


def _component_positions(header: Column) -> Column:
    """Positions (0-based) of the stock component columns present by exact header text."""
    found = F.transform(_lits(config.STOCK_COMPONENTS), lambda c: F.array_position(header, c) - 1)
    return F.filter(found, lambda p: p >= 0)


def project_lines(grid: DataFrame, profiles: DataFrame, keep_named: bool = True) -> DataFrame:
    """Mapped cells of every data row as feed lines: the fact fields as raw text per line.

    Unmapped fields are null on every line of their file, which is how the cleaning step knows
    a column is absent.  For the channel that splits stock into components, the sum of at
    least two present components (bad cells count 0) replaces the stock text.  With
    ``keep_named``, a column that is already called channel, data_type or source_file beats what
    was inferred for the file, wherever it holds a value.
    """
    p = profiles.select("file_id", "sheet_no", "header_row", "header", "channel", "data_type",
                        "mapping", _component_positions(F.col("header")).alias("_comp"))
    rows = grid.join(p, ["file_id", "sheet_no"]).filter(F.col("row_no") > F.col("header_row"))

    def cell(field):
        return F.get(F.col("cells"), F.try_element_at(F.col("mapping"), F.lit(field)))

    def own(column, inferred, valid=lambda value: value != ""):
        value = clean_text(F.get(F.col("cells"), (F.array_position("header", column) - 1).cast("int")))
        return F.when(valid(value), value).otherwise(inferred) if keep_named else inferred

    comp_sum = F.aggregate(F.col("_comp"), F.lit(0).cast("decimal(38,4)"),
                           lambda acc, pos: acc + to_measure(clean_text(F.get(F.col("cells"), pos))))
    composite = F.col("channel").contains(config.XIAOXIANG) & (F.size("_comp") >= config.STOCK_COMPONENTS_MIN)
    return rows.select(
        "file_id", F.col("row_no").alias("line_no"), own("channel", F.col("channel")).alias("channel"),
        own("data_type", F.col("data_type"), lambda value: value.isin(DATA_TYPES)).alias("data_type"),
        own("source_file", F.lit(None).cast("string")).alias("source_file"), cell("date").alias("date_text"), cell("sku_id").alias("sku_id"),
        cell("sku_name").alias("sku_name"), cell("city").alias("city"), cell("store").alias("store"),
        cell("sales_qty").alias("sales_qty_text"), cell("sales_amount").alias("sales_amount_text"),
        cell("purchase_qty").alias("purchase_qty_text"),
        F.when(composite, comp_sum.cast("decimal(18,4)").cast("string"))
        .otherwise(cell("stock_qty")).alias("stock_qty_text"),
        composite.alias("composite_stock"))
