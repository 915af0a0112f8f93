"""Financial ratios, screens and models based on annual filings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.jobs.filings import (
    FilingHistory,
    validate_filing_files,
    write_company_screens,
    write_screens,
)
from marketlens.jobs.training import train_logistic_model
from marketlens.models import peer_groups
from marketlens.models.classifiers import build_distress_examples
from marketlens.operators import filings
from marketlens.operators.market import yearly_return_risk
from marketlens.plans import inputs
from marketlens.session import scratch_folder
from marketlens.sources.stored_table import Change
from marketlens.sources.tables import read_table

# Filings on or after this date are merged into the history as a separate incremental load.
LATEST_LOAD_FROM = date(2017, 1, 1)


def _load_current_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    return filings.current_filings(inputs.ratios_with_duplicates(spark, data_dir))


def read_filing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the provider's annual filing files, quarantining malformed lines."""
    lines = inputs.provider_lines(spark, data_dir)
    return validate_filing_files(lines, scratch_folder(spark, "filing-files"))


def financial_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cash, current, debt and cash-flow-to-debt ratios for each filing."""
    return inputs.ratios(spark, data_dir).drop("screen")


def company_screens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write distressed and healthy filings to separate CSV outputs."""
    return write_screens(
        inputs.ratios(spark, data_dir), scratch_folder(spark, "screens")
    )


def company_screen_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write distressed and healthy filings for each company's file and return its line counts."""
    files = read_table(spark, data_dir, "csv_files")
    lines = inputs.provider_lines(spark, data_dir)
    return write_company_screens(files, lines, scratch_folder(spark, "company-screens"))


def filing_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the amendment history per company-year for point-in-time screen lookups."""
    history = FilingHistory(spark, scratch_folder(spark, "filing-history"))
    raw_filings = read_table(spark, data_dir, "filings")
    is_backlog = F.col("filed_on").isNull() | (F.col("filed_on") < LATEST_LOAD_FROM)
    history.merge_load(Change("backlog"), raw_filings.filter(is_backlog))
    history.merge_load(
        Change(f"from {LATEST_LOAD_FROM}"), raw_filings.filter(~is_backlog)
    )
    return history.versions.read()


def screen_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise company transitions between screens across consecutive fiscal years."""
    return filings.screen_transitions(_load_current_filings(spark, data_dir))


def ratio_percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentile ranks of each company's ratios within the fiscal year."""
    return filings.ratio_percentile_ranks(_load_current_filings(spark, data_dir))


def distress_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict next-year distress risk from 2015 onwards with a model trained on earlier years."""
    examples = build_distress_examples(_load_current_filings(spark, data_dir))
    predictions = train_logistic_model(
        examples, scratch_folder(spark, "distress-model")
    )
    return predictions.select(
        *filings.COMPANY_YEAR,
        F.col("label").alias("distressed_next"),
        F.col("chance").alias("risk"),
    )


def cluster_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster companies into peer groups by financial ratios, stock returns and risk."""
    return_risk = yearly_return_risk(inputs.returns(spark, data_dir))
    profiles = peer_groups.build_company_profiles(
        _load_current_filings(spark, data_dir), return_risk
    )
    return peer_groups.cluster_companies(profiles)
