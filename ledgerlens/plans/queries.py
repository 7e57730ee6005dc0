"""The query catalog.

Each function takes a SparkSession and the folder holding the ledger's Parquet
tables (``invoice_lines``, ``base_extract``, ``feature_export``) and returns a
DataFrame. Jobs that publish tables write them under a fresh folder in the
session's checkpoint root and return the published result.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import cleaning, features, history, products, profiling, purchases, reports
from ledgerlens.operators.history import cohort_retention as retention
from ledgerlens.operators.history import feature_history
from ledgerlens.runtime import freeze, work_folder
from ledgerlens.sources.ledger import read_invoice_lines

log = logging.getLogger("ledgerlens.queries")


def _table(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw invoice lines with the declared eight-column schema."""
    return read_invoice_lines(spark, _table(data_dir, "invoice_lines"))


def _analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_lines(spark, data_dir)
    return cleaning.analysis_lines(raw, raw.count())  # Parquet files know their number of rows


def _customer_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.customer_lines(cleaning.base_ledger(_analysis(spark, data_dir)))


# --- cleaning -----------------------------------------------------------------


def anomaly_lines(spark, data_dir, code: str = "C2"):
    """Raw lines breaking a data rule (guest, negative quantity, invalid cancellation, negative or zero price, a given stock code), one row per line and rule."""
    return cleaning.anomaly_rows(raw_lines(spark, data_dir), code)


def non_product_free_lines(spark, data_dir):
    """Analysis lines without postage, fees, manual entries, discounts and other non-product lines."""
    return cleaning.drop_non_products(_analysis(spark, data_dir))


def sales_only_lines(spark, data_dir):
    """Analysis lines with a positive quantity (returns and write-offs left out)."""
    return cleaning.drop_returns(_analysis(spark, data_dir))


def invoice_headers(spark, data_dir):
    """One row per (customer, invoice) with the invoice's earliest time."""
    return cleaning.invoice_headers(_customer_lines(spark, data_dir))


# --- profiling ------------------------------------------------------------------


def duplicate_rows(spark, data_dir):
    """Every copy of each raw line that occurs more than once, with the group size."""
    return profiling.duplicate_rows(raw_lines(spark, data_dir))


def duplicate_count(spark, data_dir):
    """Surplus copies of whole raw rows, as delivered and after description stripping."""
    return profiling.duplicate_count(raw_lines(spark, data_dir))


def cleaning_funnel(spark, data_dir):
    """Rows entering and leaving each cleaning step, raw lines to the base ledger."""
    return profiling.cleaning_funnel(raw_lines(spark, data_dir))


def sign_audit(spark, data_dir):
    """Counts of negative and zero quantities and prices in the raw ledger."""
    return profiling.sign_audit(raw_lines(spark, data_dir))


def column_profile(spark, data_dir):
    """Type, rows, nulls and null share of each raw column."""
    return profiling.column_profile(raw_lines(spark, data_dir))


def numeric_summary(spark, data_dir):
    """Count, mean, deviation, min, exact quartiles and max of each numeric analysis column."""
    return profiling.numeric_summary(freeze(_analysis(spark, data_dir).select(*profiling.NUMERIC_COLUMNS)))


def categorical_profile(spark, data_dir):
    """Cardinality and five most common values of each text column."""
    return profiling.categorical_profile(raw_lines(spark, data_dir))


def missingness_by_month(spark, data_dir):
    """Null share of each raw column per invoice month."""
    return profiling.missingness_by_month(raw_lines(spark, data_dir))


def iqr_outliers(spark, data_dir):
    """Lines beyond 1.5 interquartile ranges for quantity, price and revenue (counted, not removed)."""
    return profiling.iqr_outliers(freeze(_analysis(spark, data_dir).select(*profiling.IQR_COLUMNS)))


def log_magnitude_histogram(spark, data_dir):
    """Histogram of ln(1 + |x|) of quantity, price and revenue with automatic bins."""
    return profiling.log_magnitude_histogram(freeze(_analysis(spark, data_dir).select(*profiling.IQR_COLUMNS)))


def quantity_box_stats_by_year(spark, data_dir):
    """Box-plot statistics of line quantity per year."""
    return profiling.quantity_box_stats_by_year(freeze(_analysis(spark, data_dir).select("year", "quantity")))


def spearman_matrix(spark, data_dir):
    """Spearman correlation of every pair of numeric analysis columns, nulls dropped per pair."""
    return profiling.spearman_matrix(_analysis(spark, data_dir))


# --- revenue reports ------------------------------------------------------------


def customers_by_country(spark, data_dir):
    """Distinct known customers per country."""
    return reports.customers_by_country(_analysis(spark, data_dir))


def approx_customers_by_country(spark, data_dir):
    """Approximate distinct known customers per country (HyperLogLog++), for very large ledgers."""
    return reports.approx_customers_by_country(_analysis(spark, data_dir))


def countries_top_with_others(spark, data_dir, top_n: int = 10, threshold: int = 30):
    """Customers per country, the tail folded into one Others row when there are many countries."""
    return reports.countries_top_with_others(reports.customers_by_country(_analysis(spark, data_dir)), top_n, threshold)


def guest_breakdown(spark, data_dir):
    """Top countries, descriptions, days and months by guest line count."""
    return reports.guest_breakdown(raw_lines(spark, data_dir))


def price_anomaly_descriptions(spark, data_dir):
    """Most frequent descriptions among negative-price and zero-price lines."""
    return reports.price_anomaly_descriptions(raw_lines(spark, data_dir))


def priciest_items(spark, data_dir, n: int = 5000):
    """Distinct descriptions and stock codes among the highest-priced lines."""
    return reports.priciest_items(_analysis(spark, data_dir), n)


def extreme_lines(spark, data_dir, n: int = 50):
    """The highest and lowest lines by quantity and by invoice time."""
    return reports.extreme_lines(_analysis(spark, data_dir), n)


def top_products_per_year(spark, data_dir):
    """Top products by net revenue in each year."""
    return reports.top_products_per_year(_analysis(spark, data_dir))


def top_customers(spark, data_dir):
    """Top (customer, country) pairs by net revenue."""
    return reports.top_customers(_analysis(spark, data_dir))


def top_countries_per_year(spark, data_dir):
    """Top countries by revenue in each year with their share of those countries."""
    return reports.top_countries_per_year(_analysis(spark, data_dir))


def customer_revenue_summary(spark, data_dir):
    """Distribution summary of net revenue per known customer."""
    return reports.customer_revenue_summary(_analysis(spark, data_dir))


def negative_revenue_customers(spark, data_dir):
    """Known customers whose net revenue is below zero."""
    return reports.negative_revenue_customers(_analysis(spark, data_dir))


def revenue_by_year(spark, data_dir):
    """Net revenue per calendar year."""
    return reports.revenue_by_year(_analysis(spark, data_dir))


def revenue_by_month(spark, data_dir):
    """Net revenue per calendar month present, in time order."""
    return reports.revenue_by_month(_analysis(spark, data_dir))


def revenue_month_pivot(spark, data_dir):
    """Year by month revenue matrix; absent months are null."""
    return reports.revenue_month_pivot(reports.revenue_by_month(_analysis(spark, data_dir)))


def revenue_day_pivot(spark, data_dir):
    """Per year and month, revenue of each day of the month."""
    return reports.revenue_day_pivot(_analysis(spark, data_dir))


def months_per_year(spark, data_dir):
    """Distinct active months per year."""
    return reports.months_per_year(_analysis(spark, data_dir))


def weekday_line_stats(spark, data_dir):
    """Median, sum and count of line revenue per year and weekday, Monday first."""
    return reports.weekday_line_stats(freeze(_analysis(spark, data_dir).select("year", "invoice_date", "day_of_week", "revenue")))


def revenue_mom(spark, data_dir):
    """Monthly revenue with percent change from the previous month present in the same year."""
    return reports.revenue_mom(reports.revenue_by_month(_analysis(spark, data_dir)))


def revenue_yoy(spark, data_dir):
    """Monthly revenue with percent change from the same month in the latest earlier year."""
    return reports.revenue_yoy(reports.revenue_by_month(_analysis(spark, data_dir)))


def revenue_growth_matrix(spark, data_dir):
    """Year by month matrices of revenue growth over the month and over the year before."""
    return reports.revenue_growth_matrix(freeze(reports.revenue_by_month(_analysis(spark, data_dir))))


def weekday_matrix(spark, data_dir):
    """Year by weekday matrices of median line revenue and number of lines."""
    return reports.weekday_matrix(freeze(weekday_line_stats(spark, data_dir)))


def approx_line_revenue_quantiles(spark, data_dir):
    """Percentiles of line revenue from a quantile sketch with bounded rank error."""
    return reports.approx_line_revenue_quantiles(_analysis(spark, data_dir))


# --- customer features ----------------------------------------------------------


def _rollup(spark, data_dir) -> DataFrame:
    return freeze(features.customer_rollup(_customer_lines(spark, data_dir)))


def rfm_core(spark, data_dir):
    """Per customer: last line time, distinct invoices and net revenue (cancellations included)."""
    return features.customer_rollup(_customer_lines(spark, data_dir)).select(
        "customer_id", "last_purchase_date", "frequency", "monetary"
    )


def customer_recency(spark, data_dir):
    """Whole days from each customer's last line to the latest line of any customer."""
    r = _rollup(spark, data_dir)
    return features.with_features(r, features.latest_time(r)).select("customer_id", "last_purchase_date", "recency")


def customer_return_ratio(spark, data_dir):
    """Per customer, returned value over sold value (0 without sales)."""
    r = features.customer_rollup(_customer_lines(spark, data_dir))
    ratio = F.coalesce(F.try_divide(F.col("returned").cast("double"), F.col("sold").cast("double")), F.lit(0.0))
    return r.select("customer_id", ratio.alias("return_ratio"))


def customer_avg_order_value(spark, data_dir):
    """Per customer, net revenue per distinct invoice."""
    r = features.customer_rollup(_customer_lines(spark, data_dir))
    aov = F.try_divide(F.col("monetary").cast("double"), F.col("frequency").cast("double"))
    return r.select("customer_id", aov.alias("avg_order_value"))


def customer_tenure(spark, data_dir):
    """Whole days (half to even) from each customer's first line to the latest line of any customer."""
    r = _rollup(spark, data_dir)
    return features.with_features(r, features.latest_time(r)).select("customer_id", "customer_tenure_days")


def interpurchase_days(spark, data_dir):
    """Per customer, mean days between consecutive invoices."""
    return features.interpurchase_days(cleaning.invoice_headers(_customer_lines(spark, data_dir)))


_SCORE_COLUMNS = ["customer_id", "recency", "frequency", "monetary", "recency_score", "frequency_score", "monetary_score"]


def _ranked(spark, data_dir) -> DataFrame:
    return features.ranked_metrics(features.customer_features(_customer_lines(spark, data_dir)))


def rfm_ntile_scores(spark, data_dir):
    """Exact NTILE quintile scores of recency (reversed), frequency and monetary."""
    return features.ntile_scores(_ranked(spark, data_dir)).select(*_SCORE_COLUMNS)


def rfm_qcut_scores(spark, data_dir):
    """Quintile scores cut at interpolated quantile edges of the same ranks."""
    ranked = _ranked(spark, data_dir)
    if ranked.agg(F.max("n")).first()[0] == 1:
        raise ValueError("quantile cuts need at least two customers")
    return features.qcut_scores(ranked).select(*_SCORE_COLUMNS)


def rule_segments(spark, data_dir):
    """Two-digit R/F code and rule-based segment per customer."""
    scored = features.with_segments(features.ntile_scores(_ranked(spark, data_dir)))
    return scored.select("customer_id", "recency_score", "frequency_score", "r_f_score", "segment")


def approx_rfm_scores(spark, data_dir):
    """Quintile scores from approximate split keys, without sorting the customers."""
    from ledgerlens.operators.approx import approx_scores

    return approx_scores(features.customer_features(_customer_lines(spark, data_dir))).select(*_SCORE_COLUMNS)


def customer_rfm_features(spark, data_dir):
    """The feature job: published layers and one scored, segmented RFM row per customer."""
    from ledgerlens.plans.jobs import feature_job
    from ledgerlens.runtime import work_folder

    raw = raw_lines(spark, data_dir)
    out = feature_job(spark, raw, work_folder(spark, "features"), lines=raw.count())
    return out["features"]


def loaded_base_features(spark, data_dir):
    """Customer features of the base table that the text extracts leave, published after their checks."""
    from ledgerlens.plans.jobs import extract_feature_job

    made = extract_feature_job(spark, spark.read.parquet(_table(data_dir, "base_extract")), work_folder(spark, "loaded-features"))["features"]
    return made if made is not None else features.rfm_features(_customer_lines(spark, data_dir).limit(0))


def cohort_retention(spark, data_dir):
    """How many customers of each month's newcomers are active in later months, and their revenue."""
    return retention(_customer_lines(spark, data_dir))


def revenue_change_drivers(spark, data_dir):
    """Each month's change in revenue by new, kept, returned and paused customers and by guests."""
    return history.revenue_change_drivers(_analysis(spark, data_dir))


def match_returns_to_sales(spark, data_dir):
    """Each returned line with the customer's latest earlier purchase of the product."""
    return purchases.match_returns(freeze(_customer_lines(spark, data_dir)))


def products_bought_together(spark, data_dir):
    """The ten products most often bought on the same invoice as each product."""
    return purchases.bought_together(cleaning.drop_returns(non_product_free_lines(spark, data_dir)))


def repurchase_forecast(spark, data_dir):
    """The probability that a customer buys within 90 days, tested on the last 90 days."""
    from ledgerlens.plans.forecast import forecast_job

    return forecast_job(spark, _customer_lines(spark, data_dir), work_folder(spark, "forecast"))["forecast"]


def segment_distribution(spark, data_dir):
    """Customers, share, net revenue and mean recency per rule-based segment."""
    return reports.segment_distribution(features.rfm_features(_customer_lines(spark, data_dir)))


def segment_monthly_revenue(spark, data_dir):
    """Lines, customers and revenue per month and rule-based segment."""
    lines = freeze(_customer_lines(spark, data_dir))
    return reports.segment_monthly_revenue(lines, features.rfm_features(lines))


def clean_ledger(spark, data_dir):
    """The cleaning job: analysis and base tables and the base CSV export; returns the base ledger."""
    from ledgerlens.plans.jobs import cleaning_job
    from ledgerlens.runtime import work_folder

    raw = raw_lines(spark, data_dir)
    out = cleaning_job(spark, raw, work_folder(spark, "clean"), raw.count())
    return out["base"]


# --- segmentation ---------------------------------------------------------------


def _features_path(data_dir: str) -> str:
    return _table(data_dir, "feature_export")


def _run(spark, data_dir):
    from ledgerlens.plans.segmentation import run_for

    return run_for(spark, _features_path(data_dir))


def model_input(spark, data_dir):
    """Feature rows fit for clustering: required columns present, nulls and out-of-range rows removed."""
    from ledgerlens.operators.clustering import model_input as validate

    rows, dropped = validate(spark.read.parquet(_features_path(data_dir)))
    if dropped:
        log.warning("%d feature rows are out of range and left out of the model", dropped)
    return rows


def standardize_rfm(spark, data_dir):
    """Recency, log frequency and log monetary, each z-scored with the population deviation."""
    return _run(spark, data_dir).z


def kmeans_clusters(spark, data_dir, k: int = 3):
    """Best-of-ten-starts Euclidean k-means labels for a given k."""
    return _run(spark, data_dir).fit(k).labels.select("customer_id", "cluster")


def silhouette_score(spark, data_dir, k: int = 3):
    """Exact Euclidean silhouette (a, b, s) of every customer for the k-means labels."""
    return _run(spark, data_dir).silhouette(k)


def sampled_silhouette(spark, data_dir, k: int = 3):
    """Mean silhouette of a fixed hash sample of anchors scored against all customers."""
    from ledgerlens.operators.clustering import sampled_silhouette as sampled

    return sampled(_run(spark, data_dir).fit(k).labels, k)


def k_sweep(spark, data_dir):
    """Inertia and mean silhouette for k = 2..8."""
    return _run(spark, data_dir).k_eval_frame()


def select_k(spark, data_dir):
    """The first k with the best silhouette, raised to three if lower."""
    best_k, chosen_k = _run(spark, data_dir).chosen()
    return spark.createDataFrame([(best_k, chosen_k)], "best_k int, chosen_k int")


def segment_customers(spark, data_dir):
    """The segmentation job: clusters with business names at the chosen k, written as CSV."""
    from ledgerlens.plans.segmentation import segmentation_job
    from ledgerlens.runtime import work_folder

    return segmentation_job(spark, spark.read.parquet(_features_path(data_dir)), work_folder(spark, "segments"))["segments"]


def score_ledger_customers(spark, data_dir):
    """The ledger's customers placed in the stored segments of an earlier feature table, beside that table's own."""
    from ledgerlens.plans.segmentation import scoring_job

    current = features.rfm_features(_customer_lines(spark, data_dir))
    return scoring_job(spark, spark.read.parquet(_features_path(data_dir)), freeze(current), work_folder(spark, "scoring"))["customers"]


def _segments(spark, data_dir):
    return _run(spark, data_dir).segments()


def cluster_sizes(spark, data_dir):
    """Customers and percent share per cluster."""
    from ledgerlens.operators.clustering import cluster_sizes as sizes

    return sizes(_segments(spark, data_dir))


def cluster_profile(spark, data_dir):
    """Count, mean and median of original-scale RFM per cluster."""
    from ledgerlens.operators.clustering import cluster_profile as profile

    return profile(_segments(spark, data_dir))


def rfm_box_stats_by_cluster(spark, data_dir):
    """Box-plot statistics of recency, frequency and monetary per cluster."""
    from ledgerlens.operators.clustering import rfm_box_stats

    return rfm_box_stats(_segments(spark, data_dir))


def name_clusters(spark, data_dir):
    """Value rank and business name of each cluster."""
    return _run(spark, data_dir).names()


def segment_summary(spark, data_dir):
    """Customers and mean RFM to two decimals per named cluster."""
    from ledgerlens.operators.clustering import segment_summary as summary

    return summary(_segments(spark, data_dir))


def pca_projection(spark, data_dir):
    """Projection of the standardized matrix onto its first two principal components."""
    from ledgerlens.operators.clustering import pca_projection as project

    return project(_run(spark, data_dir).z)


def pca_variance(spark, data_dir):
    """Variance share of the first two principal components."""
    from ledgerlens.operators.clustering import pca_variance as variance

    a, b, c = variance(_run(spark, data_dir).z)
    return spark.createDataFrame([(a, b, c)], "pc1_share double, pc2_share double, explained double")


def value_histogram(spark, data_dir, bins: int = 30):
    """Thirty equal-width bins of recency, frequency and monetary of the model input."""
    rows = model_input(spark, data_dir)
    return profiling.equal_width_histogram(rows, ["recency", "frequency", "monetary"], bins)


def density_curve(spark, data_dir, points: int = 200):
    """Gaussian kernel density of recency, frequency and monetary on a 200-point grid."""
    rows = model_input(spark, data_dir)
    return profiling.density_curve(rows, ["recency", "frequency", "monetary"], points)


# --- summaries ------------------------------------------------------------------


def country_revenue_share(spark, data_dir):
    """Net revenue per country and its percent of all revenue."""
    return reports.country_revenue_share(_analysis(spark, data_dir))


def ledger_summary(spark, data_dir):
    """One-row summary of the ledger before and after cleaning."""
    raw = raw_lines(spark, data_dir)
    analysis = freeze(cleaning.analysis_lines(raw, raw.count()))
    return reports.ledger_summary(raw, analysis, cleaning.base_ledger(analysis))


def segment_transitions(spark, data_dir, months_back: int = 6):
    """Customers moving between rule-based segments from six months before the latest line to now."""
    return features.segment_transitions(_customer_lines(spark, data_dir), months_back)
