import datetime as dt
import os
import random
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.plans import forecast, segmentation

LINES = "customer_id long, invoice string, invoice_date timestamp_ntz, quantity int, revenue decimal(20,2)"
END = dt.datetime(2023, 1, 1)


def ledger(spark, customers=400):
    # made-up customers: one half buys every month, the other stopped long ago
    draw, rows = random.Random(1), []
    for c in range(customers):
        for i in range(12):
            back = i * 30 + draw.randint(0, 20) + (0 if c % 2 else 250)
            rows.append((c, f"{c}-{i}", END - dt.timedelta(days=back), 1, Decimal(5)))
    return spark.createDataFrame(rows, LINES)


def test_forecast_ranks_buyers_first_and_ignores_later_lines(spark, scratch):
    lines = ledger(spark)
    made = forecast.forecast_job(spark, lines, os.path.join(scratch, "a"))
    quality = {r.ranked_by: r.quality for r in made["quality"].collect()}
    assert quality["probability"] > 0.95 and os.path.exists(made["model_path"])
    first = {r.customer_id: r for r in made["forecast"].collect()}
    assert len(first) == 400 and {r.purchased for r in first.values()} == {0, 1}
    # without purchases after the cut, except the line that sets it, probabilities stay the same
    latest = lines.agg(F.max("invoice_date")).first()[0]
    cut = latest - dt.timedelta(days=90)
    fewer = lines.where((F.col("invoice_date") <= F.lit(str(cut)).cast("timestamp_ntz")) | (F.col("invoice_date") == F.lit(str(latest)).cast("timestamp_ntz")))
    again = {r.customer_id: r.probability for r in forecast.forecast_job(spark, fewer, os.path.join(scratch, "b"))["forecast"].collect()}
    assert all(abs(again[c] - r.probability) < 1e-6 for c, r in first.items())


def test_quality_counts_pairs(spark):
    rows = [(1.0, 1), (1.0, 0), (2.0, 1), (0.5, 0), (0.5, 1), (3.0, 0)]
    wins = sum((a > b) + 0.5 * (a == b) for a, x in rows for b, y in rows if x == 1 and y == 0)
    got = forecast.ranking_quality(spark.createDataFrame(rows, "probability double, purchased int"), "probability")
    assert abs(got - wins / 9) < 1e-12


def test_without_known_outcomes_all_are_alike(spark, scratch):
    one = spark.createDataFrame([(1, "a", END - dt.timedelta(days=100), 1, Decimal(5)), (2, "b", END, 1, Decimal(5))], LINES)
    made = forecast.forecast_job(spark, one, scratch)
    assert [tuple(r)[-2:] for r in made["forecast"].collect()] == [(0, 0.5)] and made["model_path"] is None
    assert forecast.forecast_job(spark, one.limit(0), scratch + "/none")["forecast"].count() == 0


def test_stored_segments_place_each_row_by_itself(spark, scratch):
    draw = random.Random(2)
    groups = [(5, 40, 9000), (150, 5, 600), (500, 1, 40)]
    rows = [(i, g[0] + draw.randint(0, 9), g[1] + draw.randint(0, 2), Decimal(g[2] + draw.randint(0, 20))) for i in range(90) for g in [groups[i % 3]]]
    columns = "customer_id long, recency int, frequency long, monetary decimal(20,2)"
    feats = spark.createDataFrame(rows, columns)
    made = segmentation.scoring_job(spark, feats, feats.union(spark.createDataFrame([(999, 1, 50, Decimal(20000)), (998, 1, 1, Decimal(-1))], columns)), scratch, ks=(2, 3), starts=3)
    got = {(r.source, r.customer_id): r for r in made["customers"].collect()}
    assert len(got) == 90 + 91 and made["dropped_out_of_range"] == 1
    for i in range(90):
        assert got["fitted", i][2:] == got["scored", i][2:]  # the same values are placed alike
        assert got["fitted", i].cluster == got["fitted", i % 3].cluster
    assert got["scored", 999].segment_name == got["fitted", 0].segment_name == "Champions"
    alone = segmentation.with_segment(feats.where("customer_id = 7"), spark.read.parquet(made["model_path"])).first()
    assert tuple(alone) == tuple(got["scored", 7][1:])


def test_sampled_choice_of_k(spark):
    rows = [(i, 10 * (i % 3) + i % 2, 1 + 30 * (i % 3), Decimal(10 + 900 * (i % 3))) for i in range(60)]
    feats = spark.createDataFrame(rows, "customer_id long, recency int, frequency long, monetary decimal(20,2)")
    run = segmentation.SegmentationRun(feats, ks=(2, 3), starts=2, anchors=20)
    assert run.chosen()[1] == 3 and run.silhouette(3).count() == 20
