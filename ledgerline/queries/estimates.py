"""Queries based on approximate aggregations and machine learning models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerline.models import anomalies, category, forecast, merchants, segments
from ledgerline.operators import sketches
from ledgerline.plans.maintenance import sketch_activity
from ledgerline.queries.export import TABLES, read, create_scratch_namespace

# Default train/test cutoffs: models are trained on earlier data and evaluated on later data.
TRAIN_BEFORE = 1717200000
FORECAST_MONTH = date(2024, 7, 1)


def approx_distinct_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct counts of accounts, descriptions and transactions per month and overall."""
    namespace = create_scratch_namespace(spark, folder, reads=[TABLES.raw])
    sketch_activity(namespace)
    return sketches.estimate_distinct_counts(namespace.read(TABLES.activity_sketches))


def approx_spend_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate payment amount quantiles for each category."""
    return sketches.spend_quantiles(*read(spark, folder, TABLES.staging))


def approx_frequent_pending(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the most frequent descriptions in the review queue, as candidates for new rules."""
    return sketches.frequent_pending(*read(spark, folder, TABLES.staging))


def approx_ingest_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the lag between transaction time and raw table load time for each day."""
    return sketches.ingest_lag(*read(spark, folder, TABLES.raw))


def predict_category(
    spark: SparkSession, folder: str, train_before: int = TRAIN_BEFORE
) -> DataFrame:
    """Predict a category for every pending transaction and every labeled holdout transaction."""
    namespace = create_scratch_namespace(spark, folder, reads=[TABLES.staging])
    category.predict_categories(namespace, train_before)
    return namespace.read(TABLES.category_predictions)


def segment_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Segment accounts that have payments by their share of spending in each category."""
    namespace = create_scratch_namespace(spark, folder, reads=[TABLES.staging])
    segments.segment_accounts(namespace)
    return namespace.read(TABLES.account_segments)


def forecast_monthly_spend(
    spark: SparkSession, folder: str, month: date = FORECAST_MONTH
) -> DataFrame:
    """Return each account's forecast spend for ``month``, with its prior-month and actual spend."""
    namespace = create_scratch_namespace(spark, folder, reads=[TABLES.staging])
    forecast.forecast_spend(namespace, month)
    return namespace.read(TABLES.forecasts)


def unusual_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Detect payments whose amount, merchant or hour is anomalous for their account."""
    return anomalies.unusual_payments(*read(spark, folder, TABLES.staging))


def resolve_merchants(spark: SparkSession, folder: str) -> DataFrame:
    """Map each transaction description to its canonical merchant."""
    namespace = create_scratch_namespace(
        spark, folder, reads=[TABLES.raw, TABLES.staging]
    )
    merchants.resolve_merchants(namespace)
    return namespace.read(TABLES.merchant_aliases)
