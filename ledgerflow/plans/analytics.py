"""Monitoring estimates and models over the ledger and the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import estimates, graph
from ledgerflow.sources.tables import read_table


def approx_distinct_insurers_per_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated reporting insurers per date (HyperLogLog++, 1% deviation)."""
    return estimates.approx_distinct_insurers(read_table(spark, data_dir, "ledger"))


def approx_claims_quantiles_latest_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and upper quantiles of insurer claims totals per quarter of the latest year."""
    return estimates.approx_claims_quantiles(read_table(spark, data_dir, "ledger"))


def approx_heavy_insurers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insurers with at least 1% of all ledger rows: the skew to plan joins around."""
    return estimates.heavy_insurers(read_table(spark, data_dir, "ledger"))


def insurer_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry entries of one organization, linked by legal name or tax id."""
    return graph.insurer_name_groups(read_table(spark, data_dir, "operadoras"))


def fill_missing_account_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted account code for descriptions seen without one."""
    return estimates.predict_account_codes(read_table(spark, data_dir, "ledger"))


def claims_forecast_next_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each insurer's claims total forecast for the quarter after the latest date."""
    return estimates.forecast_next_quarter(read_table(spark, data_dir, "ledger"))


def balance_outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insurer-quarter claims totals far from the insurer's own history."""
    return estimates.balance_outliers(read_table(spark, data_dir, "ledger"))
