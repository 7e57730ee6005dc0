import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import cleaning
from ledgerlens.sources.ledger import normalize_columns
from tests.fixtures import golden_raw

EXTRACT_SCHEMA = (
    "extract_id long, line_no long, invoice string, stock_code string, description string, quantity string, "
    "invoice_date string, price string, customer_id string, country string, revenue string, year string, month string"
)


def _line(eid, no, **over):
    row = dict(invoice="500001", stock_code="A1", description=" MUG ", quantity="-48", invoice_date="2023-11-20 17:16:00",
               price="2.16", customer_id="12026", country="UK", revenue="-103.68", year="2023", month="11")
    row.update(over)
    return (eid, no, row["invoice"], row["stock_code"], row["description"], row["quantity"], row["invoice_date"],
            row["price"], row["customer_id"], row["country"], row["revenue"], row["year"], row["month"])


def test_normalize_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`Customer ID` int, customer_id int")
    with pytest.raises(ValueError, match="customer_id"):
        normalize_columns(df)


def test_non_products_and_anomalies(spark):
    a = cleaning.analysis_lines(golden_raw(spark))
    kept = {r.invoice for r in cleaning.drop_non_products(a).collect()}
    assert "100008" not in kept and "C100012" not in kept and "A100013" not in kept and "100009" in kept
    rules = [r.rule for r in cleaning.anomaly_rows(golden_raw(spark), "POST").collect()]
    assert rules.count("guest") == 2 and rules.count("invalid_cancellation") == 1 and rules.count("stock_code") == 1
    assert rules.count("zero_price") == 1 and rules.count("negative_price") == 1 and rules.count("negative_quantity") == 2
