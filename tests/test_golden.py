from decimal import Decimal

from ledgerlens.operators import cleaning, features
from tests.fixtures import GOLDEN_FEATURES, golden_raw


def test_cleaning_counts(spark):
    raw = golden_raw(spark)
    assert raw.count() == 14
    s1 = cleaning.drop_zero_price(cleaning.strip_descriptions(raw))
    assert s1.count() == 13
    s2 = cleaning.drop_invalid_cancellations(s1)
    assert s2.count() == 12
    s3 = cleaning.drop_duplicate_lines(s2)
    assert s3.count() == 11
    assert cleaning.drop_guests(s3).count() == 9
    assert cleaning.analysis_lines(raw).count() == 11
    assert raw.dropDuplicates().count() == 14


def test_golden_features(spark):
    base = cleaning.base_ledger(cleaning.analysis_lines(golden_raw(spark)))
    lines = cleaning.customer_lines(base)
    got = {r.customer_id: r for r in features.rfm_features(lines).collect()}
    assert set(got) == {row[0] for row in GOLDEN_FEATURES}
    for cid, rec, freq, mon, r, f, m, code, seg, rr, aov in GOLDEN_FEATURES:
        g = got[cid]
        assert (g.recency, g.frequency, g.monetary) == (rec, freq, Decimal(mon)), cid
        assert (g.recency_score, g.frequency_score, g.monetary_score) == (r, f, m), cid
        assert (g.r_f_score, g.segment) == (code, seg), cid
        assert abs(g.return_ratio - rr) < 1e-12 and abs(g.avg_order_value - aov) < 1e-12, cid


def test_sub_cent_price_keeps_revenue_rounding(spark):
    base = cleaning.base_ledger(cleaning.analysis_lines(golden_raw(spark)))
    row = base.where("invoice = '100007'").first()
    assert row.price == Decimal("0.00") and row.revenue == Decimal("0.00")
    lines = cleaning.customer_lines(base).where("invoice = '100007'").first()
    assert lines.revenue == Decimal("0.00")


def test_month_pivots(spark):
    from ledgerlens.operators import reports

    a = cleaning.analysis_lines(golden_raw(spark))
    bm = reports.revenue_by_month(a)
    wide = {r.year: r for r in reports.revenue_month_pivot(bm).collect()}
    assert wide[2011].m01 == 10.0 and wide[2011].m02 is None and wide[2010].m12 == 15.0
    mom = reports.revenue_month_pivot(reports.revenue_mom(bm), "mom_pct")
    assert {r.year for r in mom.collect()} == {2010, 2011}


def test_scores_equal_sql_ntile(spark, data_dir):
    import os

    lines = cleaning.customer_lines(cleaning.base_ledger(cleaning.analysis_lines(
        spark.read.parquet(os.path.join(data_dir, "sf0.01", "invoice_lines.parquet")))))
    feats = features.customer_features(lines)
    feats.createOrReplaceTempView("scored_customers")
    expected = spark.sql("""
        SELECT customer_id, 6 - ntile(5) OVER (ORDER BY recency, customer_id),
               ntile(5) OVER (ORDER BY frequency, customer_id), ntile(5) OVER (ORDER BY monetary, customer_id)
        FROM scored_customers""")
    scores = features.ntile_scores(features.ranked_metrics(feats)).select("customer_id", "recency_score", "frequency_score", "monetary_score")
    assert sorted(map(tuple, scores.collect())) == sorted(map(tuple, expected.collect()))


def test_segment_transitions_match_two_feature_runs(spark):
    from pyspark.sql import functions as F

    lines = cleaning.customer_lines(cleaning.base_ledger(cleaning.analysis_lines(golden_raw(spark))))
    got = {(r.segment_from, r.segment_to): r.customers for r in features.segment_transitions(lines, 6).collect()}
    cut = F.lit("2011-06-09 12:50:00").cast("timestamp_ntz")
    then = {r.customer_id: r.segment for r in features.rfm_features(lines.where(F.col("invoice_date") <= cut)).collect()}
    now = {r.customer_id: r.segment for r in features.rfm_features(lines).collect()}
    expected = {}
    for cid, seg in now.items():
        key = (then.get(cid, "none"), seg)
        expected[key] = expected.get(key, 0) + 1
    assert got == expected and sum(got.values()) == 7
