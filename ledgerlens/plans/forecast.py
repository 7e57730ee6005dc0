"""Who buys again soon: a model fitted on the past and tested on the latest weeks.

Customers are described by what was known at a cut in time, and the outcome is whether they
bought in the days after it. The model learns at an earlier cut, whose outcomes lie before the
later one, and is then applied at the later cut, where its ranking is measured.
"""

from __future__ import annotations

import datetime as dt
import logging
import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import ntz_literal
from ledgerlens.operators import features
from ledgerlens.operators.ranking import ordered_positions
from ledgerlens.runtime import freeze
from ledgerlens.sources.sinks import write_table

log = logging.getLogger("ledgerlens.forecast")

DAYS = 90
INPUTS = ["orders", "days_since", "days_known", "orders_a_day", "overdue", "spent"]


def known_at(lines: DataFrame, cut: dt.datetime) -> DataFrame:
    """Features of every customer with a line up to ``cut``, from such lines alone."""
    rollup = freeze(features.customer_rollup(lines.where(F.col("invoice_date") <= ntz_literal(cut))))
    known = features.with_features(rollup, features.latest_time(rollup))
    since = features.fractional_days(F.col("last_purchase_date"), ntz_literal(cut))
    age = features.fractional_days(F.col("first_purchase_date"), ntz_literal(cut))
    gap = (age - since) / F.greatest(F.col("frequency") - 1, F.lit(1))
    return known.select(
        "customer_id", "recency", "frequency", "monetary",
        F.log1p("frequency").alias("orders"),
        F.log1p(since).alias("days_since"),
        F.log1p(age).alias("days_known"),
        F.log(F.col("frequency") / (age + 30)).alias("orders_a_day"),
        F.log((since + 7) / (gap + 7)).alias("overdue"),
        F.log1p(F.greatest(F.col("monetary").cast("double"), F.lit(0.0))).alias("spent"),
    )


def with_outcome(known: DataFrame, lines: DataFrame, cut: dt.datetime, end: dt.datetime) -> DataFrame:
    """Add ``purchased``: 1 for customers who bought after ``cut`` and up to ``end``, else 0."""
    after = lines.where((F.col("invoice_date") > ntz_literal(cut)) & (F.col("invoice_date") <= ntz_literal(end)) & (F.col("quantity") > 0))
    buyers = after.select("customer_id").distinct().withColumn("purchased", F.lit(1))
    return known.join(buyers, "customer_id", "left").withColumn("purchased", F.coalesce("purchased", F.lit(0)))


def ranking_quality(scored: DataFrame, score: str, outcome: str = "purchased") -> float | None:
    """How often a row with outcome 1 scores higher than one with outcome 0; ties count half."""
    counts = freeze(scored.groupBy(score).agg(F.sum(outcome).alias("yes"), F.count("*").alias("all")).withColumn("no", F.col("all") - F.col("yes")))
    total = counts.agg(F.sum("yes"), F.sum("no")).first()
    if not total[0] or not total[1]:
        return None
    placed = ordered_positions(counts, [score], weight="no")
    wins = placed.agg(F.sum(F.col("yes") * (F.col("_pos") + F.col("no") / 2))).first()[0]
    return wins / (total[0] * total[1])


def fit(known: DataFrame) -> PipelineModel | None:
    """A logistic regression for ``purchased``; None if all outcomes are alike or there are none."""
    seen = known.agg(F.min("purchased"), F.max("purchased")).first()
    if seen[0] == seen[1]:
        return None
    inputs = VectorAssembler(inputCols=INPUTS, outputCol="inputs")
    return Pipeline(stages=[inputs, LogisticRegression(featuresCol="inputs", labelCol="purchased", regParam=0.001)]).fit(known)


def forecast_job(spark: SparkSession, lines: DataFrame, root: str, days: int = DAYS) -> dict:
    """Forecast purchases in the last ``days`` days of ``lines`` and measure how well that worked.

    Writes the fitted model, the forecast of every customer known at the cut and a table of the
    quality reached, beside that of ranking by frequency alone. If the days before the cut hold
    no or only equal outcomes, every customer has the probability 0.5 and no model is stored.
    """
    lines = freeze(lines.select("customer_id", "invoice", "invoice_date", "quantity", "revenue"))
    latest = lines.agg(F.max("invoice_date")).first()[0] or dt.datetime(1970, 1, 1)
    cut, earlier = latest - dt.timedelta(days=days), latest - dt.timedelta(days=2 * days)
    model = fit(freeze(with_outcome(known_at(lines, earlier), lines, earlier, cut)))
    known = with_outcome(known_at(lines, cut), lines, cut, latest)
    columns = ["customer_id", "recency", "frequency", "monetary", "purchased"]
    if model is None:
        scored = known.select(*columns, F.lit(0.5).alias("probability"))
    else:
        model.write().overwrite().save(os.path.join(root, "model"))
        scored = model.transform(known).select(*columns, vector_to_array("probability")[1].alias("probability"))
    forecast = spark.read.parquet(write_table(scored, os.path.join(root, "forecast")))
    reached = [(cut, name, ranking_quality(forecast, name)) for name in ("probability", "frequency")]
    for _, name, value in reached:
        log.info("ranking by %s puts a buyer before a non-buyer in a share of %s", name, value)
    quality = spark.createDataFrame(reached, "cut timestamp_ntz, ranked_by string, quality double")
    return {"forecast": forecast, "quality": spark.read.parquet(write_table(quality, os.path.join(root, "quality"))), "model_path": None if model is None else os.path.join(root, "model")}
