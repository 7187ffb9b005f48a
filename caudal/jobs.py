"""One function per job, each taking ``(spark, data_dir)``.

``data_dir`` is a ledger folder holding the Parquet tables ``movimientos``,
``productos`` and ``movimientos_crudos``.  Jobs that only compute return a
lazy DataFrame.  Jobs that write put their files under
``caudal.session.job_folder`` (inside the cluster's shared checkpoint
folder unless ``spark.caudal.output.root`` is set) and return a small
DataFrame describing what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.operators import cleaning
from caudal.plans import (
    analytics, arrivals, dashboard, distribution, ingestion, landed_reports, movements, quality, report_run, stored_reports,
)
from caudal.session import checkpoint_dir, job_folder
from caudal.sources import tables
from caudal.sources.landed import read_movements as _null_na_tokens


# ----------------------------------------------------------------------------
# Landed lines and the clean ledger
# ----------------------------------------------------------------------------

def classified_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.classify_lines(tables.landed_lines(spark, data_dir))


def clean_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_ledger(classified_lines(spark, data_dir), tables.product_catalog(spark, data_dir))


def read_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines with missing-value spellings as null."""
    return _null_na_tokens(tables.landed_lines(spark, data_dir))


def clean_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean ledger of the landed lines."""
    return clean_ledger(spark, data_dir)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts of each cleaning stage."""
    return cleaning.cleaning_audit(classified_lines(spark, data_dir))


def rejected_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Removed lines with the stage that removed them."""
    return cleaning.rejected_lines(classified_lines(spark, data_dir))


def ledger_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed_reports.ledger_detail(clean_ledger(spark, data_dir))


def fill_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed_reports.fill_descriptions(clean_ledger(spark, data_dir))


def daily_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed_reports.daily_flow(clean_ledger(spark, data_dir))


def daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed_reports.daily_report(clean_ledger(spark, data_dir))


def product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed_reports.product_summary(clean_ledger(spark, data_dir))


def counterparty_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed_reports.counterparty_ranking(clean_ledger(spark, data_dir))


def liquidity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed_reports.liquidity_alerts(clean_ledger(spark, data_dir))


def alerts_or_notice(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed_reports.alerts_or_notice(landed_reports.liquidity_alerts(clean_ledger(spark, data_dir)))


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed_reports.monthly_summary(clean_ledger(spark, data_dir))


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed_reports.executive_summary(clean_ledger(spark, data_dir))


def executive_summary_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed_reports.executive_summary_text(executive_summary(spark, data_dir))


def sliced_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily report of soles, products 3 and 4, first half of 2026; balance restarts in the slice."""
    sliced = landed_reports.slice_ledger(
        clean_ledger(spark, data_dir), currencies=["PEN"], products=[3, 4], start="2026-01-01", end="2026-06-30"
    )
    return landed_reports.daily_report(sliced)


def _clean_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean ledger with the arrival time of each movement's line."""
    return cleaning.clean_ledger(classified_lines(spark, data_dir), tables.product_catalog(spark, data_dir), keep=("recibido",))


def executive_summary_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The executive summary of every past arrival date."""
    return arrivals.executive_summary_backfill(_clean_arrivals(spark, data_dir), tables.landed_lines(spark, data_dir))


def report_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported days whose net flow changed later."""
    return arrivals.report_restatements(_clean_arrivals(spark, data_dir), tables.landed_lines(spark, data_dir))


# ----------------------------------------------------------------------------
# Reports over the stored ledger
# ----------------------------------------------------------------------------

def daily_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_reports.daily_net_flow(tables.stored_ledger(spark, data_dir))


def liquidity_position(spark: SparkSession, data_dir: str) -> DataFrame:
    position = stored_reports.liquidity_position(tables.stored_ledger(spark, data_dir))
    return position.orderBy(F.asc_nulls_last("fecha"), F.asc_nulls_last("moneda"))


def product_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_reports.product_analysis(tables.stored_ledger(spark, data_dir), tables.product_catalog(spark, data_dir))


def top_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_reports.top_counterparties(tables.stored_ledger(spark, data_dir))


def weekly_product_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_reports.weekly_product_flow(tables.stored_ledger(spark, data_dir), tables.product_catalog(spark, data_dir))


def negative_flow_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_reports.negative_flow_days(tables.stored_ledger(spark, data_dir))


def monthly_net_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.monthly_net_by_currency(tables.stored_ledger(spark, data_dir))


def product_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.product_distribution(tables.stored_ledger(spark, data_dir), tables.product_catalog(spark, data_dir))


def kpi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.kpi_totals(tables.stored_ledger(spark, data_dir))


def critical_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.critical_days(tables.stored_ledger(spark, data_dir))


# ----------------------------------------------------------------------------
# Analytics over the stored ledger
# ----------------------------------------------------------------------------



def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.stored_ledger(spark, data_dir)


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.product_catalog(spark, data_dir)


def net_flow_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.net_flow_gap(_ledger(spark, data_dir))


def monthly_product_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.monthly_product_flow(_ledger(spark, data_dir), _catalog(spark, data_dir))


def top_counterparties_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_counterparties_by_month(_ledger(spark, data_dir))


def product_liquidity_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.product_liquidity_position(_ledger(spark, data_dir))


def negative_flow_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.negative_flow_weeks(_ledger(spark, data_dir))


def negative_flow_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.negative_flow_streaks(_ledger(spark, data_dir))


def liquidity_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.liquidity_drawdown(_ledger(spark, data_dir))


def counterparty_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.counterparty_share(_ledger(spark, data_dir))


def rolling_30d_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.rolling_30d_net_flow(_ledger(spark, data_dir))


def year_over_year_monthly_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.year_over_year_monthly_flow(_ledger(spark, data_dir))


def weekday_flow_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.weekday_flow_profile(_ledger(spark, data_dir))


def balance_recovery_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.balance_recovery_days(_ledger(spark, data_dir))


def counterparty_net_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.counterparty_net_position(_ledger(spark, data_dir))


def business_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.business_days(_ledger(spark, data_dir))


def idle_business_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.idle_business_days(_ledger(spark, data_dir))


def net_flow_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.net_flow_trend(_ledger(spark, data_dir))


def net_flow_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.net_flow_forecast(_ledger(spark, data_dir))


def unusual_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_dir(spark)
    return distribution.unusual_amounts(_ledger(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.approx_amount_quantiles(_ledger(spark, data_dir))


def approx_distinct_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.approx_distinct_counterparties(_ledger(spark, data_dir))


def approx_heavy_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.approx_heavy_counterparties(_ledger(spark, data_dir))


def monthly_liquidity_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.monthly_liquidity_by_product(_ledger(spark, data_dir))


def counterparty_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.counterparty_concentration(_ledger(spark, data_dir))


def recover_from_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return movements.recover_from_descriptions(_ledger(spark, data_dir), _catalog(spark, data_dir))


def cash_book(spark: SparkSession, data_dir: str) -> DataFrame:
    return movements.cash_book(_ledger(spark, data_dir))


def liquidity_holding_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return movements.liquidity_holding_periods(_ledger(spark, data_dir))


def double_booked_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.double_booked_movements(_ledger(spark, data_dir))


def product_flow_as_named(spark: SparkSession, data_dir: str) -> DataFrame:
    return movements.product_flow_as_named(_ledger(spark, data_dir), tables.read_table(spark, data_dir, "productos_vigencia"))


# ----------------------------------------------------------------------------
# Data quality
# ----------------------------------------------------------------------------

def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_primary_key(_ledger(spark, data_dir), _catalog(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_not_null(_ledger(spark, data_dir), _catalog(spark, data_dir))


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_foreign_key(_ledger(spark, data_dir), _catalog(spark, data_dir))


def check_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_domain(_ledger(spark, data_dir))


def check_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_bounds(_ledger(spark, data_dir), _catalog(spark, data_dir))


def validate_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate_ledger(_ledger(spark, data_dir), _catalog(spark, data_dir))


def counterparty_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.counterparty_name_variants(_ledger(spark, data_dir))


def duplicate_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_movements(tables.landed_lines(spark, data_dir))


def late_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_movements(tables.landed_lines(spark, data_dir))


def stored_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.stored_id_conflicts(tables.landed_lines(spark, data_dir), _ledger(spark, data_dir))


def landed_volume_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.landed_volume_by_branch(tables.landed_lines(spark, data_dir))


def landed_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.landed_file_summary(tables.landed_lines(spark, data_dir))


# ----------------------------------------------------------------------------
# Jobs that write
# ----------------------------------------------------------------------------



def treasury_report(spark: SparkSession, data_dir: str, run_date: str | None = None) -> DataFrame:
    """Clean the landed lines and write the six report datasets under the run date."""
    checkpoint_dir(spark)
    out_root = job_folder(spark, "treasury_report", data_dir)
    return report_run.treasury_report(
        spark, tables.landed_lines(spark, data_dir), _catalog(spark, data_dir), out_root, run_date
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five dashboard datasets from the stored ledger."""
    out_root = job_folder(spark, "dashboard_refresh", data_dir)
    return dashboard.refresh_dashboard(spark, _ledger(spark, data_dir), _catalog(spark, data_dir), out_root)


def partition_ledger_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the stored ledger partitioned by month of value date."""
    out = job_folder(spark, "partition_ledger_by_month", data_dir) + "/movimientos_por_mes"
    return ingestion.partition_by_month(_ledger(spark, data_dir), out)


def export_movements_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored ledger as headered CSV in date order, read back as text."""
    out = job_folder(spark, "export_movements_csv", data_dir) + "/movimientos_csv"
    return ingestion.export_csv(_ledger(spark, data_dir), out)


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """New ids for landed lines that arrived without one."""
    checkpoint_dir(spark)
    return ingestion.assign_ids(tables.landed_lines(spark, data_dir), _ledger(spark, data_dir))
