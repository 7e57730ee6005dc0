"""Small hand-built ledgers. All rows are made up for the tests."""

import datetime as dt

from ledgerlens.sources.ledger import RAW_SCHEMA


def ts(s):
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")


# Edge cases: a duplicate that appears only after stripping, embedded quotes and
# commas, a partial return, a returns-only customer (3), a purchase under 24 hours
# before the anchor on the previous calendar day (4), a sub-cent price (5), a
# monetary tie (2 and 6), a non-product line, a null description, a guest line
# later than the anchor, a zero price, an invalid cancellation, a negative price.
GOLDEN_ROWS = [
    ("100001", "A1", "MUG ", 2, ts("2011-01-10 10:00:00"), 5.00, 1.0, "UK"),
    ("100001", "A1", "MUG", 2, ts("2011-01-10 10:00:00"), 5.00, 1.0, "UK"),
    ("100002", "B2", '7" PLATE, RED', 10, ts("2011-06-01 09:00:00"), 3.00, 2.0, "France"),
    ("C100003", "B2", '7" PLATE, RED', -4, ts("2011-06-05 09:00:00"), 3.00, 2.0, "France"),
    ("C100004", "A1", "MUG", -1, ts("2011-03-01 12:00:00"), 5.00, 3.0, "UK"),
    ("100005", "A1", "MUG", 20, ts("2011-12-08 23:00:00"), 5.00, 4.0, "Germany"),
    ("100006", "A1", "MUG", 1, ts("2011-12-09 12:50:00"), 5.00, 5.0, "UK"),
    ("100007", "P9", "PAD", 1, ts("2011-11-01 08:00:00"), 0.001, 5.0, "UK"),
    ("100008", "POST", "POSTAGE", 1, ts("2011-09-01 08:00:00"), 18.00, 6.0, "Spain"),
    ("100009", "A1", None, 3, ts("2010-12-01 08:00:00"), 5.00, 7.0, "UK"),
    ("100010", "A1", "MUG", 5, ts("2011-12-20 10:00:00"), 5.00, None, "UK"),
    ("100011", "A1", "MUG", 5, ts("2011-05-01 10:00:00"), 0.0, 1.0, "UK"),
    ("C100012", "M", "Manual", 1, ts("2011-05-02 10:00:00"), 9.00, 1.0, "UK"),
    ("A100013", "B", "Adjust bad debt", 1, ts("2011-08-12 14:00:00"), -100.00, None, "UK"),
]

# customer_id, recency, frequency, monetary, R, F, M, r_f_score, segment, return_ratio, avg_order_value
GOLDEN_FEATURES = [
    (1, 333, 1, "10.00", 2, 1, 2, "21", "hibernating", 0.0, 10.0),
    (2, 187, 2, "18.00", 4, 4, 3, "44", "loyal_customers", 0.4, 9.0),
    (3, 283, 1, "-5.00", 3, 1, 1, "31", "about_to_sleep", 0.0, -5.0),
    (4, 0, 1, "100.00", 5, 2, 5, "52", "potential_loyalists", 0.0, 100.0),
    (5, 0, 2, "5.00", 5, 5, 1, "55", "champions", 0.0, 2.5),
    (6, 99, 1, "18.00", 4, 2, 4, "42", "potential_loyalists", 0.0, 18.0),
    (7, 373, 1, "15.00", 1, 3, 2, "13", "at_risk", 0.0, 15.0),
]


def golden_raw(spark):
    return spark.createDataFrame(GOLDEN_ROWS, RAW_SCHEMA)
