"""Data-quality checks on the feeds and master tables.

Each check returns the offending rows with a reason, so a pipeline can set
them aside (quarantine) and pass the rest on. Lookups against master tables
are joins on codes that compare exactly: padded or re-cased codes do not
match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import KEY, clean_text, key_struct, with_digest
from ..schema import (CHANGE_TYPE, CHANGE_TYPES, COMMIT_VERSION, DESIGNATION_COLUMNS,
                      DESIGNATION_TYPES, INVOICE_COLUMNS, INVOICE_KEY, INVOICE_TYPES,
                      META_TYPES, ORDER_COLUMNS, ORDER_KEY, ORDER_TYPES, UPDATE_POSTIMAGE,
                      UPDATE_PREIMAGE, expected_types)
from .facts import live_invoices, live_orders, sales


def feed_problems(feed: DataFrame, outlets: DataFrame) -> DataFrame:
    """Every change row with at least one problem: its key, type, version and reasons."""
    flagged = feed_problems_full(feed, outlets)
    return flagged.where(F.size("reasons") > 0).select(*INVOICE_KEY, CHANGE_TYPE, COMMIT_VERSION,
                                                       "reasons")


def split_feed(feed: DataFrame, outlets: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """(good rows, quarantined rows with reasons) of a change feed; every row lands in one.

    The checks run once: both parts are written together under ``path``, in the
    folders ``quarantined=false`` and ``quarantined=true``, and read from there.
    """
    flagged = feed_problems_full(feed, outlets).withColumn("quarantined", F.size("reasons") > 0)
    flagged.write.partitionBy("quarantined").parquet(path)
    stored = feed.sparkSession.read.schema(flagged.schema).parquet(path)
    return (stored.where("NOT quarantined").drop("quarantined", "reasons"),
            stored.where("quarantined").drop("quarantined"))


def feed_problems_full(feed: DataFrame, outlets: DataFrame) -> DataFrame:
    """All feed columns plus ``reasons``, the sorted distinct problems (empty for good rows).

    Reasons: null_change_type, unknown_change_type, null_key (a key part is
    null), padded_key (a key string with surrounding white space),
    unknown_outlet (no outlet with equal dealer and outlet code) and
    orphan_preimage (a before-image without an after-image of the same key,
    nulls equal, at the same version).
    """
    known = (outlets.where(F.col("dealer_map_cd").isNotNull() & F.col("loc_cd").isNotNull())
             .select("dealer_map_cd", "loc_cd").distinct().withColumn("_known", F.lit(1)))
    posts = (feed.where(F.col(CHANGE_TYPE) == F.lit(UPDATE_POSTIMAGE))
             .select(key_struct(INVOICE_KEY).alias(KEY), COMMIT_VERSION).distinct()
             .withColumn("_has_post", F.lit(1)))
    columns = feed.columns
    rows = (feed.withColumn(KEY, key_struct(INVOICE_KEY))
            .join(known, ["dealer_map_cd", "loc_cd"], "left")
            .join(posts, [KEY, COMMIT_VERSION], "left"))
    ctype = F.col(CHANGE_TYPE)
    padded = F.lit(False)
    for k in INVOICE_KEY:
        if k != "dealer_map_cd":
            padded = padded | F.coalesce(F.col(k).rlike(r"^\s|\s$"), F.lit(False))
    null_key = F.lit(False)
    for k in INVOICE_KEY:
        null_key = null_key | F.col(k).isNull()
    candidates = F.array(
        F.when(ctype.isNull(), F.lit("null_change_type")),
        F.when(ctype.isNotNull() & ~ctype.isin(*CHANGE_TYPES), F.lit("unknown_change_type")),
        F.when(null_key, F.lit("null_key")),
        F.when(padded, F.lit("padded_key")),
        F.when(F.col("_known").isNull(), F.lit("unknown_outlet")),
        F.when((ctype == F.lit(UPDATE_PREIMAGE)) & F.col("_has_post").isNull(),
               F.lit("orphan_preimage")),
    )
    reasons = F.array_sort(F.array_distinct(F.filter(candidates, lambda x: x.isNotNull())))
    return rows.select(*columns, reasons.alias("reasons"))


def feed_quarantine(tables) -> DataFrame:
    """Invoice change rows that fail validation, with their reasons."""
    return feed_problems(tables.table("invoice_feed"), tables.table("dealer_outlets"))


def repeated_delivery_report(tables) -> DataFrame:
    """Change rows delivered more than once (identical in every column), with copy counts."""
    def repeats(name: str, doc: str) -> DataFrame:
        feed = with_digest(tables.table(name))
        groups = feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("copies"))
        return groups.where(F.col("copies") > 1).select(
            F.lit(name).alias("feed"), COMMIT_VERSION, CHANGE_TYPE, "dealer_map_cd",
            F.col(doc).alias("doc_num"), "copies")
    return repeats("invoice_feed", "inv_num").unionAll(repeats("order_feed", "order_num"))


def invoice_key_collisions(tables) -> DataFrame:
    """Business keys under which more than one distinct invoice was inserted.

    Keys are counted first (partial aggregation); vehicle lists are built only
    for colliding keys, from distinct (key, vin) pairs.
    """
    inserts = (tables.table("invoice_feed").where(F.col(CHANGE_TYPE) == F.lit("insert"))
               .select(*INVOICE_COLUMNS).distinct().withColumn(KEY, key_struct(INVOICE_KEY)))
    counts = (inserts.groupBy(KEY).agg(F.count(F.lit(1)).alias("inserts"))
              .where(F.col("inserts") > 1))
    vins = (inserts.where(F.col("vin").isNotNull()).select(KEY, "vin").distinct()
            .join(counts.select(KEY), [KEY], "left_semi")
            .groupBy(KEY).agg(F.array_sort(F.collect_list("vin")).alias("vins")))
    out = counts.join(vins, [KEY], "left")
    return out.select(*[F.col(f"{KEY}.{k}").alias(k) for k in INVOICE_KEY], "inserts",
                      F.coalesce(F.col("vins"), F.array().cast("array<string>")).alias("vins"))


def order_village_check(tables) -> DataFrame:
    """Live orders whose village code is missing, unknown or disagrees with the master."""
    villages = tables.table("geo_villages").where(F.col("village_cd").isNotNull())
    # Three distinct lookups (code; code and sub-district; code and state) joined
    # to the orders: each order row is checked against the master's pairs
    # without gathering a village's rows anywhere.
    known = villages.select("village_cd").distinct().withColumn("_known", F.lit(True))
    tehsils = (villages.where(F.col("tehsil_cd").isNotNull()).select("village_cd", "tehsil_cd")
               .distinct().withColumn("_tehsil_ok", F.lit(True)))
    states = (villages.where(F.col("state_cd").isNotNull()).select("village_cd", "state_cd")
              .distinct().withColumn("_state_ok", F.lit(True)))
    orders = live_orders(tables).select(*ORDER_KEY, "village_cd", "tehsil_cd", "state_cd")
    joined = (orders.join(known, ["village_cd"], "left")
              .join(tehsils, ["village_cd", "tehsil_cd"], "left")
              .join(states, ["village_cd", "state_cd"], "left"))
    problem = (F.when(F.col("village_cd").isNull(), F.lit("null_village"))
               .when(F.col("_known").isNull(), F.lit("unknown_village"))
               .when(F.col("_tehsil_ok").isNull(), F.lit("tehsil_mismatch"))
               .when(F.col("_state_ok").isNull(), F.lit("state_mismatch")))
    return (joined.withColumn("problem", problem).where(F.col("problem").isNotNull())
            .select(*ORDER_KEY, "village_cd", "problem"))


def orphan_outlet_invoices(tables) -> DataFrame:
    """Distinct live invoices whose (dealer, outlet) matches no outlet of the master."""
    outlets = tables.table("dealer_outlets").select("dealer_map_cd", "loc_cd")
    inv = live_invoices(tables).select(*INVOICE_KEY, "inv_date", "dealer_map_cd", "loc_cd")
    orphans = inv.join(outlets, ["dealer_map_cd", "loc_cd"], "left_anti")
    return orphans.select(*INVOICE_KEY, "inv_date")


def duplicate_vin_report(tables) -> DataFrame:
    """Vehicle numbers on two or more distinct uncancelled live invoices."""
    per_vin = (sales(tables).where(F.col("vin").isNotNull())
               .groupBy("vin")
               .agg(F.count(F.lit(1)).alias("invoices"), F.countDistinct("dealer_map_cd").alias("dealers")))
    return per_vin.where(F.col("invoices") >= 2)


def invoices_without_order(tables) -> DataFrame:
    """Distinct sales with no order number or whose order is not in the live order book."""
    link = ["parent_group", "dealer_map_cd", "loc_cd", "comp_fa", "order_num"]
    orders = live_orders(tables).select(*link)
    missing = sales(tables).join(orders, link, "left_anti")
    return missing.select(*INVOICE_KEY, "order_num")


def orders_without_invoice(tables) -> DataFrame:
    """Distinct live orders that no live invoice (cancelled or not) refers to."""
    link = ["parent_group", "dealer_map_cd", "loc_cd", "comp_fa", "order_num"]
    invoices = live_invoices(tables).select(*link)
    open_orders = live_orders(tables).join(invoices, link, "left_anti")
    return open_orders.select(*ORDER_KEY, "state_cd", "village_cd")


def late_invoice_entries(tables, max_days: int = 30) -> DataFrame:
    """Inserted invoices committed more than ``max_days`` after their invoice date."""
    ins = with_digest(tables.table("invoice_feed").where(F.col(CHANGE_TYPE) == F.lit("insert"))).dropDuplicates()
    inv_epoch = F.unix_micros(F.col("inv_date").cast("timestamp"))
    commit_epoch = F.unix_micros(F.col("_commit_timestamp"))
    lag_seconds = (commit_epoch - inv_epoch) / F.lit(1_000_000.0)
    out = ins.where(F.col("inv_date").isNotNull()).withColumn("_lag", lag_seconds)
    return out.where(F.col("_lag") > F.lit(max_days * 86_400.0)).select(
        *INVOICE_KEY, "inv_date", "_commit_timestamp", (F.col("_lag") / 86_400.0).alias("lag_days"))


def schema_conformance(spark, tables) -> DataFrame:
    """Per expected table and column: present, its actual type, and whether it matches."""
    expected = {
        "invoice_feed": expected_types(INVOICE_COLUMNS, INVOICE_TYPES) + list(META_TYPES.items()),
        "order_feed": expected_types(ORDER_COLUMNS, ORDER_TYPES) + list(META_TYPES.items()),
        "designations": expected_types(DESIGNATION_COLUMNS, DESIGNATION_TYPES),
    }
    rows = []
    for name, columns in expected.items():
        actual = {f.name.lower(): f.dataType.simpleString() for f in tables.table(name).schema.fields}
        for column, wanted in columns:
            have = actual.get(column.lower())
            rows.append((name, column, have is not None, have, have == wanted))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, present boolean, actual_type string, ok boolean")


def village_master_dedup(tables) -> DataFrame:
    """One clean row per village code, flagging codes whose rows disagree."""
    villages = (tables.table("geo_villages").where(F.col("village_cd").isNotNull())
                .withColumn("_desc", clean_text("village_desc")))
    attrs = ["_desc", "tehsil_cd", "state_cd"]
    # Distinct values per code are counted (a null counts as a value via the
    # struct), never collected, so a code with many rows needs no big buffer.
    grouped = villages.groupBy("village_cd").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.countDistinct(F.struct(F.col(a).alias("v"))).alias(f"{a}_n") for a in attrs],
        *[F.min(a).alias(f"{a}_v") for a in attrs])

    def shared(a: str) -> F.Column:
        return F.when(F.col(f"{a}_n") == 1, F.col(f"{a}_v"))

    conflict = F.lit(False)
    for a in attrs:
        conflict = conflict | (F.col(f"{a}_n") > 1)
    return grouped.select("village_cd", "rows", shared("_desc").alias("village_desc"),
                          shared("tehsil_cd").alias("tehsil_cd"), shared("state_cd").alias("state_cd"),
                          conflict.alias("conflict"))


def designation_conflicts(tables) -> DataFrame:
    """Per designation code: defining principals, distinct descriptions and groups."""
    return (tables.table("designations").where(F.col("desg_cd").isNotNull())
            .groupBy("desg_cd")
            .agg(F.countDistinct("principal_map_cd").alias("principals"),
                 F.countDistinct("desg_desc").alias("descs"),
                 F.array_sort(F.collect_set("desig_group")).alias("groups")))


def staff_master_check(tables) -> DataFrame:
    """Employee rows with impossible manager links or contradictory status flags."""
    staff = tables.table("dealer_staff").dropDuplicates()
    known = staff.where(F.col("emp_cd").isNotNull()).select(F.col("emp_cd").alias("reports_to")) \
        .distinct().withColumn("_known", F.lit(1))
    rows = staff.join(known, ["reports_to"], "left")
    problem = (F.when(F.col("reports_to") == F.col("emp_cd"), F.lit("self_manager"))
               .when(F.col("reports_to").isNotNull() & F.col("_known").isNull(), F.lit("missing_manager"))
               .when(F.col("leaving_date") < F.col("join_date"), F.lit("leaving_before_join"))
               .when(((F.col("active_yn") == "Y") & F.col("leaving_date").isNotNull())
                     | ((F.col("active_yn") == "N") & F.col("leaving_date").isNull()),
                     F.lit("flag_conflict")))
    return rows.withColumn("problem", problem).where(F.col("problem").isNotNull()) \
        .select("emp_cd", "problem")


def staff_payroll_reconciliation(tables) -> DataFrame:
    """Employees matched against payroll lines: who is on one side only, whose names differ."""
    staff = (tables.table("dealer_staff").where(F.col("emp_cd").isNotNull())
             .select("emp_cd", F.lower(clean_text("emp_name")).alias("_name")))
    pay = (tables.table("payroll_staff").where(F.col("dms_emp_cd").isNotNull())
           .select(F.col("dms_emp_cd").alias("emp_cd"), F.lower(clean_text("empl_name")).alias("_name")))
    staff_codes = staff.groupBy("emp_cd").agg(F.lit(True).alias("_in_staff"))
    pay_codes = pay.groupBy("emp_cd").agg(F.count(F.lit(1)).alias("payroll_lines"))
    matches = (staff.where(F.col("_name").isNotNull()).distinct()
               .join(pay.where(F.col("_name").isNotNull()).distinct(), ["emp_cd", "_name"], "inner")
               .select("emp_cd").distinct().withColumn("_match", F.lit(True)))
    codes = staff_codes.join(pay_codes, ["emp_cd"], "full").join(matches, ["emp_cd"], "left")
    status = (F.when(F.col("_in_staff").isNotNull() & F.col("payroll_lines").isNotNull(), F.lit("both"))
              .when(F.col("_in_staff").isNotNull(), F.lit("staff_only"))
              .otherwise(F.lit("payroll_only")))
    return codes.select(
        "emp_cd", status.alias("status"),
        F.when(status == "both", F.coalesce(F.col("_match"), F.lit(False))).alias("name_match"),
        F.coalesce(F.col("payroll_lines"), F.lit(0)).cast("bigint").alias("payroll_lines"))
