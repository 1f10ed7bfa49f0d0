"""Scoring models trained with Spark ML on features built from the feeds.

* cancellation risk of an invoice, from its first insert, its order and outlet;
* conversion chance of a booking, from its first insert and its village;
* purchase propensity of a village next quarter, from its sales history.

Features are built with built-in column functions, so feature engineering
stays in the JVM; training is Spark ML's distributed gradient-boosted trees.
Features only use what was known when the row was first entered (or before
the scoring cut-off), never the outcome itself.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import KEY, days_between, key_struct
from ..session import run_dir
from ..schema import CHANGE_TYPE, COMMIT_VERSION, INSERT, INVOICE_KEY, ORDER_KEY, ORDER_LINK
from .facts import live_invoices, live_orders, pair, sales

SEED = 7


def first_inserts(feed: DataFrame, keys, columns) -> DataFrame:
    """Per key (nulls equal): the values of its earliest insert row, as ``KEY`` plus columns.

    Of several inserts at that version the one with the smallest values counts.
    """
    inserts = feed.where(F.col(CHANGE_TYPE) == F.lit(INSERT))
    packed = [F.col(c) for c in columns]
    firsts = (inserts.groupBy(key_struct(keys).alias(KEY))
              .agg(F.min(F.struct(F.col(COMMIT_VERSION).alias("_version"), *packed)).alias("_first")))
    return firsts.select(KEY, *[F.col(f"_first.{c}").alias(c) for c in columns])


def _fit_score(train: DataFrame, score: DataFrame, categorical: list[str], numeric: list[str],
               label: str = "label", max_iter: int = 40, depth: int = 4) -> DataFrame:
    """Fit one-hot + gradient-boosted trees on ``train``; add ``score`` (P(label=1)) to ``score``."""
    indexed, encoded = [f"{c}__ix" for c in categorical], [f"{c}__oh" for c in categorical]
    stages = [StringIndexer(inputCols=categorical, outputCols=indexed, handleInvalid="keep"),
              OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep")]
    stages.append(VectorAssembler(inputCols=encoded + numeric, outputCol="features",
                                  handleInvalid="keep"))
    stages.append(GBTClassifier(labelCol=label, featuresCol="features", maxIter=max_iter,
                                maxDepth=depth, seed=SEED))
    prep = [F.coalesce(F.col(c).cast("string"), F.lit("(null)")).alias(c) for c in categorical]
    nums = [F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(c) for c in numeric]

    def shape(df: DataFrame, with_label: bool) -> DataFrame:
        others = [c for c in df.columns if c not in set(categorical) | set(numeric)]
        return df.select(*others, *prep, *nums)

    # Fitting reads the rows many times; stored, the feeds are folded only once.
    path = run_dir(train.sparkSession, "model-rows")
    shape(train, True).write.parquet(path)
    model = Pipeline(stages=stages).fit(train.sparkSession.read.parquet(path))
    scored = model.transform(shape(score, False))
    return scored.withColumn("score", vector_to_array("probability")[1])


def cancellation_risk(tables, cutoff: str = "2024-10-01") -> DataFrame:
    """Risk that an invoice gets cancelled, for live invoices dated from ``cutoff`` on.

    Features use only what was known when the invoice was first committed.
    """
    feed = tables.table("invoice_feed")
    first = first_inserts(feed, INVOICE_KEY, [
        "inv_type", "price_for_cd", "inv_date", "order_date", "order_num", "comp_fa",
        "loc_cd", "dealer_map_cd", "parent_group", "_commit_timestamp"])
    orders = (tables.table("order_feed").where(F.col(CHANGE_TYPE) == F.lit(INSERT))
              .groupBy(*ORDER_LINK).agg(F.min("_commit_timestamp").alias("_ordered")))
    known = F.coalesce(F.col("_ordered") <= F.col("_commit_timestamp"), F.lit(False))
    outlets = (tables.table("dealer_outlets").groupBy("dealer_map_cd", "loc_cd")
               .agg(F.max("outlet_type").alias("outlet_type")))
    feats = (first.join(orders, list(ORDER_LINK), "left")
             .join(outlets, ["dealer_map_cd", "loc_cd"], "left")
             .select(KEY, F.col("inv_type").alias("f_inv_type"), "price_for_cd", "outlet_type",
                     days_between("_commit_timestamp", "inv_date").alias("entry_lag"),
                     F.when(F.col("order_date") >= F.lit("2000-01-01").cast("timestamp_ntz"),
                            days_between("inv_date", "order_date")).alias("order_lag"),
                     F.col("order_num").isNull().cast("double").alias("no_order"),
                     (~known).cast("double").alias("order_missing"),
                     F.col("outlet_type").isNull().cast("double").alias("outlet_missing"),
                     F.col("comp_fa").rlike(r"\s$").cast("double").alias("padded")))
    live = live_invoices(tables).withColumn(KEY, key_struct(INVOICE_KEY)).select(
        KEY, *INVOICE_KEY, "inv_date",
        F.col("cancel_date").isNotNull().cast("double").alias("label"))
    rows = live.join(feats, [KEY], "left")
    cut = F.lit(cutoff).cast("timestamp_ntz")
    train = rows.where(F.col("inv_date") < cut)
    score = rows.where(F.col("inv_date") >= cut)
    scored = _fit_score(train, score, ["f_inv_type", "price_for_cd", "outlet_type"],
                        ["entry_lag", "order_lag", "no_order", "order_missing",
                         "outlet_missing", "padded"])
    return scored.select(*INVOICE_KEY, "score")


def order_conversion(tables, train_before: str = "2024-09-01",
                     score_from: str = "2024-09-01", score_until: str = "2024-11-30") -> DataFrame:
    """Chance that a live booking turns into an invoice, for bookings in the scoring window."""
    feed = tables.table("order_feed")
    first = first_inserts(feed, ORDER_KEY, ["booking_amt", "village_cd", "village_type"])
    villages = (tables.table("geo_villages").where(F.col("village_cd").isNotNull())
                .groupBy("village_cd").agg(F.max("village_type").alias("master_type")))
    feats = (first.join(villages, ["village_cd"], "left")
             .select(KEY, "village_type", "master_type",
                     F.col("booking_amt").cast("double").alias("booking_amt")))
    invoiced = (live_invoices(tables).select(*ORDER_LINK).distinct().withColumn("_inv", F.lit(1)))
    live = (live_orders(tables).join(invoiced, list(ORDER_LINK), "left")
            .withColumn(KEY, key_struct(ORDER_KEY))
            .select(KEY, *ORDER_KEY, "order_date",
                    F.col("_inv").isNotNull().cast("double").alias("label")))
    rows = live.join(feats, [KEY], "left")
    day = F.to_date("order_date")
    train = rows.where(day < F.lit(train_before).cast("date"))
    score = rows.where((day >= F.lit(score_from).cast("date")) & (day <= F.lit(score_until).cast("date")))
    # Booking amount and village type carry the signal; finer features overfit small books.
    scored = _fit_score(train, score, ["village_type", "master_type"], ["booking_amt"],
                        max_iter=20, depth=3)
    return scored.select(*ORDER_KEY, "score")


def _village_history(pairs_df: DataFrame, villages: DataFrame, cutoff: str) -> DataFrame:
    cut = F.lit(cutoff).cast("date")
    past = pairs_df.where(F.to_date("inv_date") < cut)
    day = F.to_date("inv_date")
    hist = (past.groupBy("village_cd")
            .agg(F.count(F.lit(1)).alias("sales_all"),
                 F.count(F.when(day >= F.date_sub(cut, 91), F.lit(1))).alias("sales_q1"),
                 F.count(F.when(day >= F.date_sub(cut, 182), F.lit(1))).alias("sales_h1"),
                 F.datediff(cut, F.max(day)).alias("days_since")))
    out = villages.join(hist, ["village_cd"], "left")
    zero = F.lit(0)
    return out.select("village_cd", "population", "households", "village_type",
                      *[F.coalesce(F.col(c), zero).alias(c) for c in ("sales_all", "sales_q1", "sales_h1")],
                      F.coalesce(F.col("days_since"), F.lit(9_999)).alias("days_since"))


def village_propensity(tables) -> DataFrame:
    """Chance that each village of the master gets a sale in the next quarter."""
    villages = (tables.table("geo_villages").where(F.col("village_cd").isNotNull())
                .groupBy("village_cd")
                .agg(F.max("population").alias("population"), F.max("households").alias("households"),
                     F.max("village_type").alias("village_type")))
    pairs_df = (pair(sales(tables), live_orders(tables))
                .where(F.col("village_cd").isNotNull() & F.col("inv_date").isNotNull())
                .select("village_cd", "inv_date"))
    labels = (pairs_df.where((F.to_date("inv_date") >= F.lit("2024-07-01").cast("date"))
                             & (F.to_date("inv_date") <= F.lit("2024-09-30").cast("date")))
              .select("village_cd").distinct().withColumn("label", F.lit(1.0)))
    train = (_village_history(pairs_df, villages, "2024-07-01").join(labels, ["village_cd"], "left")
             .withColumn("label", F.coalesce(F.col("label"), F.lit(0.0))))
    score = _village_history(pairs_df, villages, "2024-10-01")
    numeric = ["sales_all", "sales_q1", "sales_h1", "days_since", "population", "households"]
    scored = _fit_score(train, score, ["village_type"], numeric)
    return scored.select("village_cd", "score")
