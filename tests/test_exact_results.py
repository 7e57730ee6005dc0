"""Hand-worked cases: exact ties and zeros, tables without customers, blocks of customers."""

import datetime as dt
import tracemalloc
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from ledgerlens.operators import approx, cleaning, clustering, features, reports
from ledgerlens.plans.segmentation import run_for
from ledgerlens.sources.csv_files import snake_case_names
from ledgerlens.sources.ledger import RAW_SCHEMA
from ledgerlens.streaming.ledger import CustomerRfmSink, MonthlyRevenueSink

DAY = dt.datetime(2022, 5, 4, 9, 30)


def raw(spark, lines):
    rows = [(f"1{i}", code, code, q, DAY, price, customer, country) for i, (code, q, price, customer, country) in enumerate(lines)]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_ties_and_zeros_are_exact(spark):
    lines = [("b", 3, 0.1, 1.0, "X"), ("a", 1, 0.3, 2.0, "Y"), ("B", 1, 0.1, 3.0, "A"), ("B", 1, 0.2, 3.0, "A")]
    lines += [("z", 1, 0.3, 9.0, "Z"), ("z", -1, 0.1, 9.0, "Z"), ("z", -1, 0.2, 9.0, "Z")]
    analysis = cleaning.analysis_lines(raw(spark, lines))
    assert [r.stock_code for r in reports.top_products_per_year(analysis).orderBy("rank").collect()] == ["B", "a", "b", "z"]
    assert [r.customer_id for r in reports.top_customers(analysis).orderBy("rank").collect()] == [1, 2, 3, 9]
    assert [r.country for r in reports.top_countries_per_year(analysis).orderBy("rank").collect()] == ["A", "X", "Y", "Z"]
    assert reports.negative_revenue_customers(analysis).count() == 0


def test_a_ledger_of_guests_has_no_customers(spark):
    lines = cleaning.customer_lines(cleaning.base_ledger(cleaning.analysis_lines(raw(spark, [("a", 1, 1.0, None, "X")]))))
    assert features.rfm_features(lines).count() == 0


@pytest.mark.parametrize("n", [1, 2, 4, 7])
def test_few_customers_get_approximate_scores(spark, n):
    rows = [(i, i, i, float(i)) for i in range(1, n + 1)]
    got = approx.approx_scores(spark.createDataFrame(rows, "customer_id long, recency int, frequency long, monetary double"))
    scores = [r.frequency_score for r in got.orderBy("customer_id").collect()]
    assert scores == ([1, 2, 3, 4][:n] if n < 5 else [1, 1, 2, 2, 3, 4, 5])


def test_silhouette_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(clustering, "SILHOUETTE_BLOCK", 40)
    rng = np.random.default_rng(1)
    x, label = rng.normal(size=(150, 3)), rng.integers(0, 3, 150)
    df = spark.createDataFrame([(i, *map(float, p), int(c)) for i, (p, c) in enumerate(zip(x, label))], f"customer_id long, {' double, '.join(clustering.Z)} double, cluster int")
    got = {r.customer_id: r.s for r in clustering.silhouette(df, 3).collect()}
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(2))
    for i in range(150):
        a = d[i, label == label[i]].sum() / ((label == label[i]).sum() - 1)
        b = min(d[i, label == c].mean() for c in range(3) if c != label[i])
        assert got[i] == pytest.approx((b - a) / max(a, b))


def test_distances_of_two_blocks_are_not_held_at_once():
    rng = np.random.default_rng(2)
    anchors = pd.DataFrame({"customer_id": range(3000), **{z: rng.normal(size=3000) for z in clustering.Z}, "cluster_k2": rng.integers(0, 2, 3000)})
    tracemalloc.start()
    clustering._distance_sums([2], "customer_id")(anchors, anchors.add_prefix("to_"))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 3000 * 3000 * 8 / 4


def test_segmentation_reads_the_current_table(spark, scratch):
    schema = "customer_id long, recency int, frequency long, monetary decimal(20,2), return_ratio double, avg_order_value double"
    for n in (10, 25):
        rows = [(i, i, i, 10 * i, 0.0, 1.0) for i in range(1, n + 1)]
        spark.createDataFrame([(a, b, c, Decimal(d), e, f) for a, b, c, d, e, f in rows], schema).write.mode("overwrite").parquet(f"{scratch}/f")
        assert run_for(spark, f"{scratch}/f").z.count() == n


def test_streams_accept_batches_without_new_lines(spark, scratch):
    lines = raw(spark, [("a", 2, 1.5, 1.0, "X"), ("b", 1, 2.0, None, "X")])
    guests, nothing = lines.where("customer_id is null"), lines.limit(0)
    months, customers = MonthlyRevenueSink(f"{scratch}/m"), CustomerRfmSink(f"{scratch}/c")
    for batch_id, batch in enumerate([nothing, guests, lines, lines, guests, nothing]):
        months(batch, batch_id)
        customers(batch, batch_id)
    assert [r.revenue for r in months.current(spark).collect()] == [5.0]
    assert [(r.customer_id, r.frequency, r.monetary) for r in customers.current(spark).collect()] == [(1, 1, 3)]


def test_headers_become_snake_case():
    header = ["Invoice", "Customer ID", "invoiceDate", "stock-code", "Unit Cost", " Line2Total ", "VATRate", "Größe"]
    assert snake_case_names(header) == ["invoice", "customer_id", "invoice_date", "stock_code", "unit_cost", "line2_total", "vatrate", "gr_e"]
    for clash in (["CustomerID", "customer id"], ["Unit Cost", "unit_cost"]):
        with pytest.raises(ValueError, match="are named"):
            snake_case_names(clash)
