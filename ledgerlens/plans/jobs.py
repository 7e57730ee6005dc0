"""End-to-end jobs: cleaning, features and segmentation.

Each job writes its tables under ``root`` (a folder shared by the cluster),
reads them back for the next step - so every step starts from a short lineage -
and returns the published DataFrames.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import checks, cleaning, features
from ledgerlens.plans.segmentation import segmentation_job
from ledgerlens.sources.extracts import TIME_FORMAT, load_base_csv, load_extracts
from ledgerlens.sources.ledger import read_ledger_csv
from ledgerlens.sources.sinks import export_csv, parquet_ref, publish, publish_query, write_table


def cleaning_job(spark: SparkSession, raw: DataFrame, root: str, lines: int = 0) -> dict:
    """Raw lines (``lines`` of them, if known) -> analysis table (by year) -> base table (11 columns) -> gzipped base CSV export."""
    analysis_path = write_table(cleaning.analysis_lines(raw, lines), os.path.join(root, "analysis"), ["year"])
    analysis = spark.read.parquet(analysis_path).select(*cleaning.ANALYSIS_COLUMNS)
    base_path = write_table(cleaning.base_ledger(analysis), os.path.join(root, "base"))
    base = spark.read.parquet(base_path)
    csv_path = export_csv(base, os.path.join(root, "base_csv"), TIME_FORMAT, compress=True)
    return {"analysis": analysis, "base": base, "base_path": base_path, "csv_path": csv_path}


def _intermediate_sql(base_path: str) -> str:
    return (
        "SELECT customer_id, invoice, CAST(invoice_date AS TIMESTAMP_NTZ) AS invoice_date, quantity, price, "
        "CAST(quantity * price AS DECIMAL(20,2)) AS revenue, description, stock_code, country, year, month "
        f"FROM {parquet_ref(base_path)} WHERE customer_id IS NOT NULL"
    )


def publish_features(spark: SparkSession, base_path: str, root: str, run_checks: bool = True) -> dict:
    """Stored base ledger -> one scored RFM row per customer, published only once it is checked.

    Customer lines and features are written to ``root``, a folder of this run alone, and
    checked there: invoice, time, quantity and price of every base line, and one row for each
    customer. Only then do the views ``staging.stg_retail``, ``intermediate.int_retail_cleaned``,
    ``dim.dim_customers`` and ``mart.mart_customer_rfm_features`` move to the new tables. If a
    check fails, it raises and readers keep what was published before.
    """
    staged = cleaning.staged_lines(spark.read.parquet(base_path))
    lines_path = write_table(cleaning.customer_lines(staged), os.path.join(root, "lines"))
    lines = spark.read.parquet(lines_path)
    feats_path = write_table(features.rfm_features(lines), os.path.join(root, "features"))
    feats = spark.read.parquet(feats_path)
    result = {"lines": lines, "features": feats}
    if run_checks:
        layers = {"staging": staged, "intermediate": lines, "lines": lines, "features": feats}
        result["not_null"] = checks.assert_no_failures(checks.not_null_counts(layers))
        checks.assert_unique(feats, "customer_id")
    publish(spark, "staging", "stg_retail", base_path)
    publish_query(spark, "intermediate", "int_retail_cleaned", _intermediate_sql(base_path))
    publish(spark, "dim", "dim_customers", lines_path)
    publish(spark, "mart", "mart_customer_rfm_features", feats_path)
    result["csv_path"] = export_csv(feats, os.path.join(root, "features_csv"))
    return result


def feature_job(spark: SparkSession, raw: DataFrame, root: str, run_checks: bool = True, lines: int = 0) -> dict:
    """Raw lines (``lines`` of them, if known) -> cleaned base ledger -> checked and published customer features."""
    cleaned = cleaning_job(spark, raw, os.path.join(root, "clean"), lines)
    return publish_features(spark, cleaned["base_path"], root, run_checks)


def extract_feature_job(spark: SparkSession, extracts: DataFrame, root: str) -> dict:
    """Text extracts of the base ledger -> the loaded base table -> published customer features.

    Extracts with a bad line are reported and leave the loaded table as it was. Without any
    valid extract nothing is published and there are no ``features``.
    """
    loaded = load_extracts(spark, extracts, os.path.join(root, "loaded"))
    if loaded["published"] is None:
        return {"loaded": loaded, "features": None}
    return {"loaded": loaded, **publish_features(spark, loaded["published"]["path"], root)}


def csv_segmentation_job(spark: SparkSession, csv_path: str, root: str) -> dict:
    """CSV ledger exports -> named customer segments, each step from the files of the one before.

    The ledger is cleaned and exported, the export is loaded typed and whole or not at all,
    features are published once they pass their checks, and customers are clustered.
    """
    cleaned = cleaning_job(spark, read_ledger_csv(spark, csv_path), os.path.join(root, "clean"))
    loaded = load_base_csv(spark, cleaned["csv_path"], os.path.join(root, "loaded"))
    if not loaded["published"]:
        raise ValueError(f"the exported base ledger has {loaded['bad_count']} lines that can't be loaded, e.g. {loaded['bad_lines'][:3]}")
    made = publish_features(spark, loaded["path"], os.path.join(root, "features"))
    return {"features": made["features"], **segmentation_job(spark, made["features"], os.path.join(root, "segments"))}


def reports_job(spark: SparkSession, raw: DataFrame, root: str) -> dict:
    """Every ledger report from one cleaned analysis table.

    The analysis ledger is computed once (one de-duplication shuffle) and
    written partitioned by year; each report then reads that table, so a year
    filter prunes partitions and no report repeats the cleaning. Returns report
    name -> path of its Parquet table.
    """
    from ledgerlens.operators import profiling, reports

    analysis_path = write_table(cleaning.analysis_lines(raw), os.path.join(root, "analysis"), ["year"])
    analysis = spark.read.parquet(analysis_path).select(*cleaning.ANALYSIS_COLUMNS)
    by_month_path = write_table(reports.revenue_by_month(analysis), os.path.join(root, "revenue_by_month"))
    by_month = spark.read.parquet(by_month_path)
    by_country_path = write_table(reports.customers_by_country(analysis), os.path.join(root, "customers_by_country"))
    by_country = spark.read.parquet(by_country_path)
    builders = {
        "revenue_by_year": lambda: reports.revenue_by_year(analysis),
        "revenue_month_pivot": lambda: reports.revenue_month_pivot(by_month),
        "revenue_mom": lambda: reports.revenue_mom(by_month),
        "revenue_yoy": lambda: reports.revenue_yoy(by_month),
        "revenue_day_pivot": lambda: reports.revenue_day_pivot(analysis),
        "months_per_year": lambda: reports.months_per_year(analysis),
        "weekday_line_stats": lambda: reports.weekday_line_stats(analysis),
        "countries_top_with_others": lambda: reports.countries_top_with_others(by_country),
        "country_revenue_share": lambda: reports.country_revenue_share(analysis),
        "top_products_per_year": lambda: reports.top_products_per_year(analysis),
        "top_customers": lambda: reports.top_customers(analysis),
        "top_countries_per_year": lambda: reports.top_countries_per_year(analysis),
        "customer_revenue_summary": lambda: reports.customer_revenue_summary(analysis),
        "negative_revenue_customers": lambda: reports.negative_revenue_customers(analysis),
        "priciest_items": lambda: reports.priciest_items(analysis),
        "extreme_lines": lambda: reports.extreme_lines(analysis),
        "numeric_summary": lambda: profiling.numeric_summary(analysis),
        "iqr_outliers": lambda: profiling.iqr_outliers(analysis),
        "quantity_box_stats_by_year": lambda: profiling.quantity_box_stats_by_year(analysis),
        "log_magnitude_histogram": lambda: profiling.log_magnitude_histogram(analysis),
        "spearman_matrix": lambda: profiling.spearman_matrix(analysis),
        "guest_breakdown": lambda: reports.guest_breakdown(raw),
        "price_anomaly_descriptions": lambda: reports.price_anomaly_descriptions(raw),
        "column_profile": lambda: profiling.column_profile(raw),
        "categorical_profile": lambda: profiling.categorical_profile(raw),
        "missingness_by_month": lambda: profiling.missingness_by_month(raw),
        "sign_audit": lambda: profiling.sign_audit(raw),
        "duplicate_count": lambda: profiling.duplicate_count(raw),
        "cleaning_funnel": lambda: profiling.cleaning_funnel(raw),
    }
    paths = {"analysis": analysis_path, "revenue_by_month": by_month_path, "customers_by_country": by_country_path}
    for name, build in builders.items():
        paths[name] = write_table(build(), os.path.join(root, name))
    return paths
