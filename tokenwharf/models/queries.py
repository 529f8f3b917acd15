"""Model entry points. Each function takes a Spark session and a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tokenwharf.models import anomalies, forecast, segments, spam
from tokenwharf.sources.storage import ScratchSpace
from tokenwharf.sources.tables import InputTables


def spam_token_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spam probability of each listed token and save the model in the cluster's shared folder."""
    tables = InputTables(spark, data_dir)
    return spam.train(
        tables.transfers(),
        tables.tokens(),
        tables.labels(),
        ScratchSpace(spark, "spam").location,
    ).scores


def address_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account to one of eight behavioural segments."""
    return segments.address_segments(InputTables(spark, data_dir).transfers())


def token_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest week's forecast and actual counts for each regularly traded token."""
    return forecast.backtest(InputTables(spark, data_dir).transfers())


def unusual_transfer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return anomaly scores for each transfer's amount, timing and counterparties relative to its token."""
    return anomalies.transfer_scores(InputTables(spark, data_dir).transfers())
