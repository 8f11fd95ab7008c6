"""Predict work order turnaround time.

Durations are skewed, so the model predicts ln(1 + hours) as the sum of two terms: a baseline for the
work type, from a linear regression on its tokens, and a vendor effect. Vendor cardinality grows with
the data, so vendor effects are joined from a table instead of being fitted as regression coefficients.
"""

from datetime import datetime, timedelta

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideledger.functions.text import words
from tideledger.jobs import job
from tideledger.learning.training import PREDICTION_PLACES
from tideledger.operators.joins import Lookup
from tideledger.sources.raw import read_raw, get_sync_cutoff
from tideledger.sources.scratch import materialize
from tideledger.staging.work_orders import (
    UNKNOWN_CATEGORY,
    dedupe_work_orders,
    turnaround_minutes,
)

# Shrink each vendor's effect toward 0 as if it had this many additional orders with average turnaround.
VENDOR_PRIOR_ORDERS = 3


def forecast_turnaround(orders: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on orders completed before the cutoff and predict turnaround for those created at or after it."""
    hours = F.when(turnaround_minutes() >= 0, turnaround_minutes() / 60)
    is_unknown = F.col("service_category") == UNKNOWN_CATEGORY
    work_tokens = F.when(is_unknown, words(F.lower("raw_service_type"))).otherwise(
        F.array("service_category")
    )
    features = orders.select(
        "work_order_id",
        "vendor_name",
        F.coalesce(work_tokens, F.array(F.lit(UNKNOWN_CATEGORY))).alias("work"),
        hours.alias("actual_hours"),
        (F.col("completed_at_utc") < F.lit(cutoff)).alias("is_past"),
        (F.col("created_at_utc") >= F.lit(cutoff)).alias("is_new"),
    )
    features = materialize(features, "orders")
    history = (
        features.where(F.col("is_past") & F.isnotnull("actual_hours"))
        .groupBy("vendor_name", "work")
        .agg(
            F.count("*").alias("orders"),
            F.sum(F.log1p("actual_hours")).alias("log_hours"),
            F.max("actual_hours").alias("longest"),
        )
    )
    predictions = _predict(
        materialize(history, "turnaround-history"), features.where("is_new")
    )
    return predictions.select("work_order_id", "actual_hours", "predicted_hours")


@job
def predict_turnaround(spark: SparkSession, data_dir: str, days: int = 60) -> DataFrame:
    """Return predicted and, where known, actual hours for orders created in the last ``days`` days."""
    cutoff = get_sync_cutoff(read_raw(spark, data_dir, "raw_work_orders")) - timedelta(
        days=days
    )
    return forecast_turnaround(dedupe_work_orders(spark, data_dir), cutoff)


def _predict(history: DataFrame, new_orders: DataFrame) -> DataFrame:
    max_hours = history.agg(F.max("longest")).first()[0]
    if max_hours is None:
        return new_orders.withColumn("predicted_hours", F.lit(None).cast("double"))
    hashing_tf = HashingTF(
        inputCol="work", outputCol="features", numFeatures=1 << 15, binary=True
    )
    work_types = history.groupBy("work").agg(
        F.sum("orders").alias("weight"),
        (F.sum("log_hours") / F.sum("orders")).alias("label"),
    )
    regression = LinearRegression(
        weightCol="weight", regParam=1e-3, maxIter=20, tol=1e-4, solver="l-bfgs"
    )
    baseline_model = regression.fit(
        hashing_tf.transform(materialize(work_types, "kinds-of-work"))
    )

    residual_sum = F.sum(F.col("log_hours") - F.col("orders") * F.col("prediction"))
    vendor_effects = (
        baseline_model.transform(hashing_tf.transform(history))
        .groupBy("vendor_name")
        .agg((residual_sum / (F.sum("orders") + VENDOR_PRIOR_ORDERS)).alias("slowness"))
    )
    orders = Lookup(
        materialize(vendor_effects, "vendor-effects"), ["vendor_name"]
    ).join_to(new_orders, "work_order_id")
    log_hours = F.greatest(
        F.col("prediction") + F.coalesce("slowness", F.lit(0.0)), F.lit(0.0)
    )
    # Token coefficients in a long description can add up to any duration, so cap at the observed maximum.
    hours = F.round(F.least(F.expm1(log_hours), F.lit(max_hours)), PREDICTION_PLACES)
    return baseline_model.transform(hashing_tf.transform(orders)).withColumn(
        "predicted_hours", hours
    )
