"""Reference SQL (DuckDB dialect) stating what each deterministic query returns.

The statements run over views named after the input tables (``invoice_lines``,
``base_extract``, ``feature_export``) and are used by the tests to check the
Spark plans. They are written for clarity, not speed.
"""

# Unicode whitespace stripped from descriptions, as DuckDB chr() codes.
_WS = "||".join(
    f"chr({c})"
    for c in [9, 10, 11, 12, 13, 32, 133, 160, 5760, 8192, 8193, 8194, 8195, 8196, 8197, 8198, 8199, 8200, 8201, 8202, 8232, 8233, 8239, 8287, 12288]
)

ANALYSIS_CTE = f"""
stripped AS (
  SELECT invoice, stock_code, trim(description, {_WS}) AS description, quantity, invoice_date, price,
         CASE WHEN isnan(customer_id) THEN NULL ELSE customer_id END AS customer_id, country
  FROM invoice_lines
),
kept AS (
  SELECT DISTINCT * FROM stripped
  WHERE price IS DISTINCT FROM 0 AND NOT coalesce(starts_with(invoice, 'C') AND quantity > 0, false)
),
analysis AS (
  SELECT invoice, stock_code, description, quantity, invoice_date, price, CAST(customer_id AS BIGINT) AS customer_id,
         country, quantity * price AS revenue, CAST(year(invoice_date) AS INT) AS year,
         CAST(month(invoice_date) AS INT) AS month, CAST(day(invoice_date) AS INT) AS day,
         CAST(hour(invoice_date) AS INT) AS hour, dayname(invoice_date) AS day_of_week,
         CAST(invoice_date AS DATE) AS date
  FROM kept
),
base AS (
  SELECT invoice, stock_code, description, quantity, invoice_date, CAST(price AS DECIMAL(10,2)) AS price,
         customer_id, country, CAST(revenue AS DECIMAL(20,2)) AS revenue, year, month
  FROM analysis WHERE customer_id IS NOT NULL
),
lines AS (
  SELECT customer_id, invoice, invoice_date, quantity, price, CAST(quantity * price AS DECIMAL(20,2)) AS revenue,
         description, stock_code, country, year, month
  FROM base
)"""

_SEGMENT = """CASE
      WHEN recency_score <= 2 AND frequency_score <= 2 THEN 'hibernating'
      WHEN recency_score <= 2 AND frequency_score <= 4 THEN 'at_risk'
      WHEN recency_score <= 2 THEN 'cant_lose'
      WHEN recency_score = 3 AND frequency_score <= 2 THEN 'about_to_sleep'
      WHEN recency_score = 3 AND frequency_score = 3 THEN 'need_attention'
      WHEN recency_score = 3 THEN 'loyal_customers'
      WHEN recency_score = 4 AND frequency_score = 1 THEN 'promising'
      WHEN recency_score = 4 AND frequency_score <= 3 THEN 'potential_loyalists'
      WHEN recency_score = 4 THEN 'loyal_customers'
      WHEN frequency_score = 1 THEN 'new_customers'
      WHEN frequency_score <= 3 THEN 'potential_loyalists'
      ELSE 'champions'
    END"""

_FEATURES_OF_LINES = """,
core AS (
  SELECT customer_id, max(invoice_date) AS last_purchase_date, min(invoice_date) AS first_purchase_date,
         count(DISTINCT invoice) AS frequency, CAST(sum(revenue) AS DECIMAL(20,2)) AS monetary,
         sum(CASE WHEN revenue > 0 THEN revenue ELSE 0 END) AS sold,
         sum(CASE WHEN revenue < 0 THEN -revenue ELSE 0 END) AS returned
  FROM lines GROUP BY customer_id
),
anchor AS (SELECT max(invoice_date) AS a FROM lines),
feat AS (
  SELECT core.*, CAST((epoch_us(a) - epoch_us(last_purchase_date)) // 86400000000 AS INT) AS recency,
         coalesce(CAST(returned AS DOUBLE) / nullif(CAST(sold AS DOUBLE), 0), 0.0) AS return_ratio,
         CAST(monetary AS DOUBLE) / nullif(frequency, 0) AS avg_order_value,
         CAST(round_even((epoch_us(a) - epoch_us(first_purchase_date)) / 86400000000.0, 0) AS BIGINT) AS customer_tenure_days
  FROM core, anchor
),
scored AS (
  SELECT feat.*,
         CAST(6 - ntile(5) OVER (ORDER BY recency, customer_id) AS INT) AS recency_score,
         CAST(ntile(5) OVER (ORDER BY frequency, customer_id) AS INT) AS frequency_score,
         CAST(ntile(5) OVER (ORDER BY monetary, customer_id) AS INT) AS monetary_score
  FROM feat
),
segmented AS (
  SELECT scored.*, CAST(recency_score AS VARCHAR) || CAST(frequency_score AS VARCHAR) AS r_f_score,
    """ + _SEGMENT + """ AS segment
  FROM scored
)"""

FEATURES_CTE = ANALYSIS_CTE + _FEATURES_OF_LINES

_RAW = "invoice, stock_code, description, quantity, invoice_date, price, customer_id, country"
_ANALYSIS_COLS = _RAW + ", revenue, year, month, day, hour, day_of_week, date"

ANALYSIS_LINES_SQL = f"WITH {ANALYSIS_CTE} SELECT {_ANALYSIS_COLS} FROM analysis"

CLEAN_LEDGER_SQL = f"WITH {ANALYSIS_CTE} SELECT * FROM base"

CUSTOMER_LINES_SQL = f"WITH {ANALYSIS_CTE} SELECT * FROM lines"

INVOICE_HEADERS_SQL = f"WITH {ANALYSIS_CTE} SELECT customer_id, invoice, min(invoice_date) AS invoice_date FROM lines GROUP BY 1, 2"

SALES_ONLY_LINES_SQL = f"WITH {ANALYSIS_CTE} SELECT {_ANALYSIS_COLS} FROM analysis WHERE quantity > 0"

NON_PRODUCT_FREE_LINES_SQL = f"""WITH {ANALYSIS_CTE}
SELECT {_ANALYSIS_COLS} FROM analysis
WHERE NOT coalesce(stock_code IN ('POST', 'DOT', 'M', 'D', 'C2', 'AMAZONFEE', 'BANK CHARGES', 'CRUK'), false)
  AND NOT coalesce(regexp_matches(lower(description), 'manual|postage|dotcom postage|bank charges|amazon fee|discount|adjust|carriage'), false)"""

ANOMALY_LINES_SQL = f"""
SELECT 'guest' AS rule, {_RAW} FROM invoice_lines WHERE customer_id IS NULL
UNION ALL SELECT 'negative_quantity', {_RAW} FROM invoice_lines WHERE quantity < 0
UNION ALL SELECT 'invalid_cancellation', {_RAW} FROM invoice_lines WHERE starts_with(invoice, 'C') AND quantity > 0
UNION ALL SELECT 'negative_price', {_RAW} FROM invoice_lines WHERE price < 0
UNION ALL SELECT 'zero_price', {_RAW} FROM invoice_lines WHERE price = 0
UNION ALL SELECT 'stock_code', {_RAW} FROM invoice_lines WHERE stock_code = 'C2'"""

DUPLICATE_ROWS_SQL = f"""
SELECT {_RAW}, copies FROM (
  SELECT *, count(*) OVER (PARTITION BY {_RAW}) AS copies FROM invoice_lines
) WHERE copies > 1"""

DUPLICATE_COUNT_SQL = f"""
SELECT 'raw' AS stage, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM invoice_lines)) AS BIGINT) AS duplicates FROM invoice_lines
UNION ALL
SELECT 'stripped', CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT invoice, stock_code, trim(description, {_WS}), quantity,
       invoice_date, price, customer_id, country FROM invoice_lines)) AS BIGINT) FROM invoice_lines"""

CLEANING_FUNNEL_SQL = f"""WITH {ANALYSIS_CTE},
c AS (SELECT
  (SELECT count(*) FROM invoice_lines) AS r0,
  (SELECT count(*) FROM stripped WHERE price IS DISTINCT FROM 0) AS r1,
  (SELECT count(*) FROM stripped WHERE price IS DISTINCT FROM 0 AND NOT coalesce(starts_with(invoice, 'C') AND quantity > 0, false)) AS r2,
  (SELECT count(*) FROM kept) AS r3,
  (SELECT count(*) FROM kept WHERE customer_id IS NOT NULL) AS r4)
SELECT 1 AS step_no, 'drop_zero_price' AS step, CAST(r0 AS BIGINT) AS rows_before, CAST(r1 AS BIGINT) AS rows_after FROM c
UNION ALL SELECT 2, 'drop_invalid_cancellations', r1, r2 FROM c
UNION ALL SELECT 3, 'drop_duplicates', r2, r3 FROM c
UNION ALL SELECT 4, 'drop_guests', r3, r4 FROM c"""

SIGN_AUDIT_SQL = """
SELECT count(*) AS total, count(*) FILTER (WHERE quantity < 0) AS negative_quantity,
       count(*) FILTER (WHERE quantity = 0) AS zero_quantity, count(*) FILTER (WHERE price < 0) AS negative_price,
       count(*) FILTER (WHERE price = 0) AS zero_price
FROM invoice_lines"""

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT {i} AS ordinal, '{c}' AS column_name, '{t}' AS data_type, count(*) AS rows, "
    f"count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if t == 'double' else ''}) AS nulls, "
    f"count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if t == 'double' else ''}) / count(*) AS null_share "
    "FROM invoice_lines"
    for i, (c, t) in enumerate(
        [
            ("invoice", "string"),
            ("stock_code", "string"),
            ("description", "string"),
            ("quantity", "int"),
            ("invoice_date", "timestamp_ntz"),
            ("price", "double"),
            ("customer_id", "double"),
            ("country", "string"),
        ],
        start=1,
    )
)

_NUMERIC = ["quantity", "price", "customer_id", "revenue", "year", "month", "day", "hour"]

NUMERIC_SUMMARY_SQL = f"WITH {ANALYSIS_CTE}, long AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM analysis" for c in _NUMERIC
) + """)
SELECT column_name, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q75,
       max(value) AS max
FROM long GROUP BY column_name"""

CATEGORICAL_PROFILE_SQL = "WITH long AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value FROM invoice_lines WHERE {c} IS NOT NULL"
    for c in ["invoice", "stock_code", "description", "country"]
) + """),
counts AS (SELECT column_name, value, count(*) AS n FROM long GROUP BY 1, 2),
totals AS (SELECT column_name, count(*) AS cardinality, sum(n) AS nonnull FROM counts GROUP BY 1),
ranked AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rank FROM counts)
SELECT r.column_name, CAST(rank AS INT) AS rank, value, cardinality, n / nonnull AS share
FROM ranked r JOIN totals USING (column_name) WHERE rank <= 5"""

MISSINGNESS_BY_MONTH_SQL = " UNION ALL ".join(
    f"SELECT strftime(invoice_date, '%Y-%m') AS bucket, '{c}' AS column_name, "
    f"avg(CASE WHEN {c} IS NULL{' OR isnan(' + c + ')' if c in ('price', 'customer_id') else ''} THEN 1 ELSE 0 END) AS null_share "
    "FROM invoice_lines GROUP BY 1"
    for c in ["invoice", "stock_code", "description", "quantity", "invoice_date", "price", "customer_id", "country"]
)

IQR_OUTLIERS_SQL = f"WITH {ANALYSIS_CTE}, long AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM analysis" for c in ["quantity", "price", "revenue"]
) + """),
q AS (SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM long GROUP BY 1),
b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT b.column_name, q1, q3, lower, upper, count(*) FILTER (WHERE value < lower OR value > upper) AS outliers,
       100.0 * count(*) FILTER (WHERE value < lower OR value > upper) / count(*) AS pct
FROM long JOIN b USING (column_name) GROUP BY ALL"""

QUANTITY_BOX_STATS_BY_YEAR_SQL = f"""WITH {ANALYSIS_CTE},
q AS (SELECT year, quantile_cont(CAST(quantity AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(quantity AS DOUBLE), 0.5) AS median,
             quantile_cont(CAST(quantity AS DOUBLE), 0.75) AS q3 FROM analysis GROUP BY year),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS hf FROM q)
SELECT year, q1, median, q3, CAST(min(quantity) FILTER (WHERE quantity >= lf AND quantity <= hf) AS DOUBLE) AS low,
       CAST(max(quantity) FILTER (WHERE quantity >= lf AND quantity <= hf) AS DOUBLE) AS high,
       count(*) FILTER (WHERE quantity < lf OR quantity > hf) AS outliers
FROM analysis JOIN f USING (year) GROUP BY year, q1, median, q3"""

CUSTOMERS_BY_COUNTRY_SQL = f"""WITH {ANALYSIS_CTE}
SELECT country, count(DISTINCT customer_id) AS customers FROM analysis WHERE country IS NOT NULL GROUP BY country"""

COUNTRIES_TOP_WITH_OTHERS_SQL = f"""WITH {ANALYSIS_CTE},
c AS (SELECT country, count(DISTINCT customer_id) AS customers FROM analysis WHERE country IS NOT NULL GROUP BY country),
r AS (SELECT CAST(row_number() OVER (ORDER BY customers DESC, country) AS INT) AS position, country, customers,
             count(*) OVER () AS n FROM c)
SELECT position, country, customers FROM r WHERE n <= 30 OR position <= 10
UNION ALL
SELECT 11, 'Others (' || count(*) || ' countries)', CAST(sum(customers) AS BIGINT) FROM r WHERE n > 30 AND position > 10
HAVING count(*) > 0"""

GUEST_BREAKDOWN_SQL = """WITH g AS (SELECT * FROM invoice_lines WHERE customer_id IS NULL),
long AS (
  SELECT 'country' AS dimension, country AS value FROM g
  UNION ALL SELECT 'description', description FROM g
  UNION ALL SELECT 'day', strftime(invoice_date, '%Y-%m-%d') FROM g
  UNION ALL SELECT 'month', strftime(invoice_date, '%Y-%m') FROM g
),
c AS (SELECT dimension, value, count(*) AS lines FROM long WHERE value IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY dimension ORDER BY lines DESC, value) AS INT) AS rank FROM c)
SELECT dimension, rank, value, lines FROM r WHERE rank <= 20"""

PRICE_ANOMALY_DESCRIPTIONS_SQL = """WITH k AS (
  SELECT CASE WHEN price < 0 THEN 'negative_price' WHEN price = 0 THEN 'zero_price' END AS kind, description
  FROM invoice_lines),
c AS (SELECT kind, description, count(*) AS lines FROM k WHERE kind IS NOT NULL AND description IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY kind ORDER BY lines DESC, description) AS INT) AS rank FROM c)
SELECT kind, rank, description, lines FROM r WHERE rank <= 20"""

PRICIEST_ITEMS_SQL = f"""WITH {ANALYSIS_CTE},
top AS (SELECT description, stock_code FROM analysis
        ORDER BY price DESC NULLS LAST, invoice NULLS LAST, stock_code NULLS LAST, description NULLS LAST,
                 quantity NULLS LAST, invoice_date NULLS LAST, customer_id NULLS LAST, country NULLS LAST LIMIT 5000)
SELECT DISTINCT 'description' AS column_name, description AS value FROM top
UNION ALL SELECT DISTINCT 'stock_code', stock_code FROM top"""

_TIE = "invoice NULLS LAST, stock_code NULLS LAST, description NULLS LAST, quantity NULLS LAST, invoice_date NULLS LAST, price NULLS LAST, customer_id NULLS LAST, country NULLS LAST"

EXTREME_LINES_SQL = f"WITH {ANALYSIS_CTE} " + " UNION ALL ".join(
    f"SELECT * FROM (SELECT '{kind}' AS kind, CAST(row_number() OVER (ORDER BY {order}, {_TIE}) AS INT) AS rank, {_RAW} "
    f"FROM analysis) WHERE rank <= 50"
    for kind, order in [
        ("highest_quantity", "quantity DESC"),
        ("lowest_quantity", "quantity ASC"),
        ("latest", "invoice_date DESC"),
        ("earliest", "invoice_date ASC"),
    ]
)

TOP_PRODUCTS_PER_YEAR_SQL = f"""WITH {ANALYSIS_CTE},
g AS (SELECT year, stock_code, description, sum(revenue) AS revenue FROM analysis
      WHERE stock_code IS NOT NULL AND description IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY revenue DESC, stock_code, description) AS INT) AS rank FROM g)
SELECT year, rank, stock_code, description, revenue FROM r WHERE rank <= 10"""

TOP_CUSTOMERS_SQL = f"""WITH {ANALYSIS_CTE},
g AS (SELECT customer_id, country, sum(revenue) AS revenue FROM analysis
      WHERE customer_id IS NOT NULL AND country IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY revenue DESC, customer_id, country) AS INT) AS rank FROM g)
SELECT rank, customer_id, country, revenue FROM r WHERE rank <= 20"""

TOP_COUNTRIES_PER_YEAR_SQL = f"""WITH {ANALYSIS_CTE},
g AS (SELECT year, country, sum(revenue) AS revenue FROM analysis WHERE country IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY revenue DESC, country) AS INT) AS rank FROM g)
SELECT year, rank, country, revenue, 100 * revenue / sum(revenue) OVER (PARTITION BY year) AS share_pct FROM r WHERE rank <= 5"""

CUSTOMER_REVENUE_SUMMARY_SQL = f"""WITH {ANALYSIS_CTE},
c AS (SELECT customer_id, sum(revenue) AS revenue FROM analysis WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT count(revenue) AS customers, avg(revenue) AS mean, stddev_samp(revenue) AS std, min(revenue) AS min,
       quantile_cont(revenue, 0.25) AS q25, quantile_cont(revenue, 0.5) AS median, quantile_cont(revenue, 0.75) AS q75,
       max(revenue) AS max FROM c"""

NEGATIVE_REVENUE_CUSTOMERS_SQL = f"""WITH {ANALYSIS_CTE}
SELECT customer_id, sum(revenue) AS revenue FROM analysis WHERE customer_id IS NOT NULL GROUP BY 1 HAVING sum(revenue) < 0"""

REVENUE_BY_YEAR_SQL = f"WITH {ANALYSIS_CTE} SELECT year, sum(revenue) AS revenue FROM analysis GROUP BY year"

_BY_MONTH = f"""{ANALYSIS_CTE},
bm AS (SELECT year, month, printf('%04d-%02d', year, month) AS year_month, sum(revenue) AS revenue FROM analysis GROUP BY 1, 2)"""

REVENUE_BY_MONTH_SQL = f"WITH {_BY_MONTH} SELECT * FROM bm"

REVENUE_MONTH_PIVOT_SQL = f"WITH {_BY_MONTH} SELECT year, " + ", ".join(
    f"max(revenue) FILTER (WHERE month = {m}) AS m{m:02d}" for m in range(1, 13)
) + " FROM bm GROUP BY year"

REVENUE_DAY_PIVOT_SQL = f"WITH {ANALYSIS_CTE} SELECT year, month, " + ", ".join(
    f"sum(revenue) FILTER (WHERE day = {d}) AS d{d:02d}" for d in range(1, 32)
) + " FROM analysis GROUP BY year, month"

MONTHS_PER_YEAR_SQL = f"WITH {ANALYSIS_CTE} SELECT year, count(DISTINCT month) AS months FROM analysis GROUP BY year"

WEEKDAY_LINE_STATS_SQL = f"""WITH {ANALYSIS_CTE}
SELECT year, CAST(isodow(invoice_date) AS INT) AS weekday_no, day_of_week, quantile_cont(revenue, 0.5) AS median,
       sum(revenue) AS total, count(*) AS lines
FROM analysis GROUP BY 1, 2, 3"""

REVENUE_MOM_SQL = f"""WITH {_BY_MONTH},
l AS (SELECT *, lag(revenue) OVER (PARTITION BY year ORDER BY month) AS prev FROM bm)
SELECT year, month, revenue, CASE WHEN prev <> 0 THEN (revenue / prev - 1) * 100 END AS mom_pct FROM l"""

REVENUE_YOY_SQL = f"""WITH {_BY_MONTH},
l AS (SELECT *, lag(revenue) OVER (PARTITION BY month ORDER BY year) AS prev FROM bm)
SELECT year, month, revenue, CASE WHEN prev <> 0 THEN (revenue / prev - 1) * 100 END AS yoy_pct FROM l"""

RFM_CORE_SQL = f"WITH {FEATURES_CTE} SELECT customer_id, last_purchase_date, frequency, monetary FROM core"

CUSTOMER_RECENCY_SQL = f"WITH {FEATURES_CTE} SELECT customer_id, last_purchase_date, recency FROM feat"

CUSTOMER_RETURN_RATIO_SQL = f"WITH {FEATURES_CTE} SELECT customer_id, return_ratio FROM feat"

CUSTOMER_AVG_ORDER_VALUE_SQL = f"WITH {FEATURES_CTE} SELECT customer_id, avg_order_value FROM feat"

CUSTOMER_TENURE_SQL = f"WITH {FEATURES_CTE} SELECT customer_id, customer_tenure_days FROM feat"

INTERPURCHASE_DAYS_SQL = f"""WITH {ANALYSIS_CTE},
h AS (SELECT customer_id, invoice, min(invoice_date) AS t FROM lines GROUP BY 1, 2),
g AS (SELECT customer_id, min(t) AS first, max(t) AS last, count(*) AS n FROM h GROUP BY 1)
SELECT customer_id, CASE WHEN n > 1 THEN (epoch_us(last) - epoch_us(first)) / 86400000000.0 / (n - 1) END AS avg_interpurchase_days FROM g"""

_SCORES = "customer_id, recency, frequency, monetary, recency_score, frequency_score, monetary_score"

RFM_NTILE_SCORES_SQL = f"WITH {FEATURES_CTE} SELECT {_SCORES} FROM scored"

RFM_QCUT_SCORES_SQL = f"""WITH {FEATURES_CTE},
r AS (SELECT feat.*, row_number() OVER (ORDER BY recency, customer_id) AS rr, row_number() OVER (ORDER BY frequency, customer_id) AS fr,
             row_number() OVER (ORDER BY monetary, customer_id) AS mr, count(*) OVER () AS n FROM feat)
SELECT customer_id, recency, frequency, monetary,
       CAST(6 - greatest(1, ceil(5.0 * (rr - 1) / (n - 1))) AS INT) AS recency_score,
       CAST(greatest(1, ceil(5.0 * (fr - 1) / (n - 1))) AS INT) AS frequency_score,
       CAST(greatest(1, ceil(5.0 * (mr - 1) / (n - 1))) AS INT) AS monetary_score
FROM r"""

RULE_SEGMENTS_SQL = f"WITH {FEATURES_CTE} SELECT customer_id, recency_score, frequency_score, r_f_score, segment FROM segmented"

_FEATURE_COLS = (
    "customer_id, recency, frequency, monetary, recency_score, frequency_score, monetary_score, r_f_score, segment, "
    "return_ratio, avg_order_value"
)

CUSTOMER_RFM_FEATURES_SQL = f"WITH {FEATURES_CTE} SELECT {_FEATURE_COLS} FROM segmented"

CHECK_UNIQUE_FEATURES_SQL = f"""WITH {FEATURES_CTE}
SELECT customer_id, count(*) AS occurrences FROM segmented GROUP BY 1 HAVING count(*) > 1"""

CHECK_NOT_NULL_SQL = f"""WITH {FEATURES_CTE}
SELECT 'staging' AS layer, 'invoice' AS column_name, count(*) FILTER (WHERE invoice IS NULL) AS failures FROM base
UNION ALL SELECT 'staging', 'invoice_date', count(*) FILTER (WHERE invoice_date IS NULL) FROM base
UNION ALL SELECT 'staging', 'quantity', count(*) FILTER (WHERE quantity IS NULL) FROM base
UNION ALL SELECT 'staging', 'price', count(*) FILTER (WHERE price IS NULL) FROM base
UNION ALL SELECT 'intermediate', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM lines
UNION ALL SELECT 'intermediate', 'invoice', count(*) FILTER (WHERE invoice IS NULL) FROM lines
UNION ALL SELECT 'intermediate', 'invoice_date', count(*) FILTER (WHERE invoice_date IS NULL) FROM lines
UNION ALL SELECT 'lines', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM lines
UNION ALL SELECT 'features', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM segmented"""

SEGMENT_DISTRIBUTION_SQL = f"""WITH {FEATURES_CTE}
SELECT segment, count(*) AS customers, 100.0 * count(*) / sum(count(*)) OVER () AS share_pct,
       CAST(sum(monetary) AS DECIMAL(20,2)) AS monetary, avg(recency) AS avg_recency
FROM segmented GROUP BY segment"""

SEGMENT_MONTHLY_REVENUE_SQL = f"""WITH {FEATURES_CTE}
SELECT year, month, segment, count(*) AS lines, count(DISTINCT customer_id) AS customers,
       CAST(sum(revenue) AS DECIMAL(20,2)) AS revenue
FROM lines JOIN segmented USING (customer_id) GROUP BY 1, 2, 3"""

SCORE_METHOD_MISMATCH_SQL = f"""WITH {FEATURES_CTE},
q AS (
  SELECT customer_id,
         CAST(6 - greatest(1, ceil(5.0 * (row_number() OVER (ORDER BY recency, customer_id) - 1) / (count(*) OVER () - 1))) AS INT) AS recency_score,
         CAST(greatest(1, ceil(5.0 * (row_number() OVER (ORDER BY frequency, customer_id) - 1) / (count(*) OVER () - 1))) AS INT) AS frequency_score,
         CAST(greatest(1, ceil(5.0 * (row_number() OVER (ORDER BY monetary, customer_id) - 1) / (count(*) OVER () - 1))) AS INT) AS monetary_score
  FROM feat),
j AS (SELECT s.recency_score AS lr, q.recency_score AS rr, s.frequency_score AS lf, q.frequency_score AS rf,
             s.monetary_score AS lm, q.monetary_score AS rm, s.customer_id IS NULL OR q.customer_id IS NULL AS one_side
      FROM scored s FULL JOIN q USING (customer_id))
SELECT 'recency_score' AS column_name, count(*) FILTER (WHERE one_side OR lr IS DISTINCT FROM rr) AS mismatches,
       100.0 * count(*) FILTER (WHERE one_side OR lr IS DISTINCT FROM rr) / count(*) AS pct FROM j
UNION ALL SELECT 'frequency_score', count(*) FILTER (WHERE one_side OR lf IS DISTINCT FROM rf),
       100.0 * count(*) FILTER (WHERE one_side OR lf IS DISTINCT FROM rf) / count(*) FROM j
UNION ALL SELECT 'monetary_score', count(*) FILTER (WHERE one_side OR lm IS DISTINCT FROM rm),
       100.0 * count(*) FILTER (WHERE one_side OR lm IS DISTINCT FROM rm) / count(*) FROM j"""

_INT = "'^[+-]?[0-9]+$'"

LOAD_BASE_EXTRACT_SQL = f"""WITH bad AS (
  SELECT DISTINCT extract_id FROM base_extract
  WHERE invoice IS NULL OR length(invoice) > 50 OR length(stock_code) > 50 OR length(country) > 100
     OR (quantity IS NOT NULL AND NOT (regexp_matches(quantity, {_INT}) AND try_cast(quantity AS INTEGER) IS NOT NULL))
     OR (year IS NOT NULL AND NOT (regexp_matches(year, {_INT}) AND try_cast(year AS INTEGER) IS NOT NULL))
     OR (month IS NOT NULL AND NOT (regexp_matches(month, {_INT}) AND try_cast(month AS INTEGER) IS NOT NULL))
     OR (invoice_date IS NOT NULL AND try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') IS NULL)
     OR (invoice_date IS NOT NULL AND NOT regexp_matches(invoice_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$'))
     OR (price IS NOT NULL AND try_cast(price AS DECIMAL(10,2)) IS NULL)
     OR (revenue IS NOT NULL AND try_cast(revenue AS DECIMAL(20,2)) IS NULL)
     OR (customer_id IS NOT NULL AND NOT (regexp_matches(customer_id, {_INT}) AND try_cast(customer_id AS BIGINT) IS NOT NULL))
),
latest AS (SELECT max(extract_id) AS id FROM base_extract WHERE extract_id NOT IN (SELECT extract_id FROM bad))
SELECT invoice, stock_code, description, CAST(quantity AS INTEGER) AS quantity,
       CAST(strptime(invoice_date, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS invoice_date, CAST(price AS DECIMAL(10,2)) AS price,
       CAST(customer_id AS BIGINT) AS customer_id, country, CAST(revenue AS DECIMAL(20,2)) AS revenue,
       CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month
FROM base_extract WHERE extract_id = (SELECT id FROM latest)"""

MODEL_INPUT_SQL = """SELECT customer_id, recency, frequency, monetary FROM feature_export
WHERE recency IS NOT NULL AND frequency IS NOT NULL AND monetary IS NOT NULL AND frequency >= 0 AND monetary > -1"""

_MODEL_X = f"""m AS ({MODEL_INPUT_SQL}),
x AS (SELECT customer_id, CAST(recency AS DOUBLE) AS x0, ln(1 + frequency) AS x1, ln(1 + CAST(monetary AS DOUBLE)) AS x2 FROM m)"""

STANDARDIZE_RFM_SQL = f"""WITH {_MODEL_X},
s AS (SELECT avg(x0) AS m0, stddev_pop(x0) AS s0, avg(x1) AS m1, stddev_pop(x1) AS s1, avg(x2) AS m2, stddev_pop(x2) AS s2 FROM x)
SELECT customer_id, CASE WHEN s0 > 0 THEN (x0 - m0) / s0 ELSE 0.0 END AS z_recency,
       CASE WHEN s1 > 0 THEN (x1 - m1) / s1 ELSE 0.0 END AS z_log_frequency,
       CASE WHEN s2 > 0 THEN (x2 - m2) / s2 ELSE 0.0 END AS z_log_monetary
FROM x, s"""

VALUE_HISTOGRAM_SQL = f"""WITH m AS ({MODEL_INPUT_SQL}),
long AS (SELECT 'recency' AS column_name, CAST(recency AS DOUBLE) AS value FROM m
         UNION ALL SELECT 'frequency', CAST(frequency AS DOUBLE) FROM m
         UNION ALL SELECT 'monetary', CAST(monetary AS DOUBLE) FROM m),
st AS (SELECT column_name, CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
              CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi FROM long GROUP BY 1),
w AS (SELECT *, (hi - lo) / 30 AS width FROM st),
b AS (SELECT column_name, least(CAST(floor((value - lo) / width) AS INT) + 1, 30) AS bin FROM long JOIN w USING (column_name)),
c AS (SELECT column_name, bin, count(*) AS n FROM b GROUP BY 1, 2),
grid AS (SELECT column_name, lo, hi, width, CAST(g.bin AS INT) AS bin FROM w, range(1, 31) g(bin))
SELECT grid.column_name, grid.bin, lo + (grid.bin - 1) * width AS bin_lo,
       CASE WHEN grid.bin = 30 THEN hi ELSE lo + grid.bin * width END AS bin_hi, coalesce(n, 0) AS count
FROM grid LEFT JOIN c ON grid.column_name = c.column_name AND grid.bin = c.bin"""

DENSITY_CURVE_SQL = f"""WITH m AS ({MODEL_INPUT_SQL}),
long AS (SELECT 'recency' AS column_name, CAST(recency AS DOUBLE) AS value FROM m
         UNION ALL SELECT 'frequency', CAST(frequency AS DOUBLE) FROM m
         UNION ALL SELECT 'monetary', CAST(monetary AS DOUBLE) FROM m),
st AS (SELECT column_name, count(*) AS n, stddev_samp(value) * pow(count(*), -0.2) AS h, min(value) AS lo, max(value) AS hi
       FROM long GROUP BY 1),
grid AS (SELECT column_name, n, h, CAST(g.i AS INT) AS point_no,
                CASE WHEN g.i = 200 THEN hi ELSE lo + (g.i - 1) * (hi - lo) / 199 END AS x FROM st, range(1, 201) g(i))
SELECT grid.column_name, point_no, x,
       CASE WHEN h > 0 THEN sum(exp(-0.5 * ((x - value) / h) * ((x - value) / h))) / (n * h * sqrt(2 * pi())) END AS density
FROM grid JOIN long USING (column_name) GROUP BY grid.column_name, point_no, x, n, h"""


COUNTRY_REVENUE_SHARE_SQL = f"""WITH {ANALYSIS_CTE},
g AS (SELECT country, sum(revenue) AS revenue FROM analysis WHERE country IS NOT NULL GROUP BY 1)
SELECT country, revenue, 100 * revenue / sum(revenue) OVER () AS share_pct FROM g"""

LEDGER_SUMMARY_SQL = f"""WITH {ANALYSIS_CTE},
r AS (SELECT count(*) AS raw_rows, count(*) FILTER (WHERE customer_id IS NULL) AS missing_customer,
             count(*) FILTER (WHERE description IS NULL) AS missing_description,
             count(*) FILTER (WHERE quantity < 0) AS negative_quantity, count(*) FILTER (WHERE price < 0) AS negative_price,
             count(*) FILTER (WHERE price = 0) AS zero_price FROM invoice_lines),
d AS (SELECT count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM invoice_lines)),
b AS (SELECT count(*) AS rows, count(DISTINCT customer_id) AS customers, min(invoice_date) AS first, max(invoice_date) AS last,
             count(DISTINCT (year, month)) AS months, count(*) FILTER (WHERE quantity < 0) AS neg FROM base),
c AS (SELECT country, sum(revenue) AS revenue FROM analysis WHERE country IS NOT NULL GROUP BY 1),
top AS (SELECT country, 100 * revenue / (SELECT sum(revenue) FROM c) AS share FROM c ORDER BY revenue DESC, country LIMIT 1),
m AS (SELECT printf('%04d-%02d', year, month) AS ym, sum(revenue) AS revenue FROM analysis GROUP BY year, month),
peak AS (SELECT ym, revenue FROM m ORDER BY revenue DESC, ym LIMIT 1)
SELECT raw_rows, missing_customer, missing_customer * 100.0 / raw_rows AS missing_customer_pct, missing_description,
       raw_rows - distinct_rows AS duplicate_rows, negative_quantity, negative_price, zero_price, rows AS cleaned_rows,
       customers, first AS first_invoice, last AS last_invoice, months, neg * 100.0 / rows AS negative_quantity_pct,
       top.country AS top_country, top.share AS top_country_share_pct, peak.ym AS peak_month, peak.revenue AS peak_month_revenue
FROM r, d, b, top, peak"""


LOADED_BASE_FEATURES_SQL = f"""WITH base AS ({LOAD_BASE_EXTRACT_SQL}),
lines AS (SELECT customer_id, invoice, invoice_date, CAST(quantity * price AS DECIMAL(20,2)) AS revenue FROM base WHERE customer_id IS NOT NULL)
{_FEATURES_OF_LINES} SELECT {_FEATURE_COLS} FROM segmented"""

MATCH_RETURNS_TO_SALES_SQL = f"""WITH {ANALYSIS_CTE},
r AS (SELECT row_number() OVER () AS id, * FROM lines WHERE quantity < 0),
s AS (SELECT customer_id, stock_code, invoice, invoice_date FROM lines WHERE quantity > 0),
found AS (
  SELECT r.id, max({{'sale_date': s.invoice_date, 'sale_invoice': s.invoice}}) AS sale
  FROM r JOIN s ON r.customer_id = s.customer_id AND r.stock_code = s.stock_code AND s.invoice_date <= r.invoice_date
  GROUP BY r.id
)
SELECT customer_id, stock_code, invoice AS return_invoice, invoice_date AS return_date, quantity, revenue,
       sale.sale_invoice AS sale_invoice, sale.sale_date AS sale_date,
       (epoch_us(invoice_date) - epoch_us(sale.sale_date)) // 86400000000 AS days_to_return
FROM r LEFT JOIN found USING (id)"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""WITH kept_lines AS ({NON_PRODUCT_FREE_LINES_SQL}),
b AS (SELECT DISTINCT invoice, stock_code FROM kept_lines WHERE quantity > 0 AND stock_code IS NOT NULL),
held AS (SELECT stock_code, count(*) AS n FROM b GROUP BY 1),
pairs AS (SELECT x.stock_code, y.stock_code AS companion, count(*) AS together
          FROM b x JOIN b y ON x.invoice = y.invoice AND x.stock_code <> y.stock_code GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY together DESC, companion) AS rank FROM pairs)
SELECT r.stock_code, rank, companion, together, together / h.n AS confidence,
       (together / h.n) / (c.n / (SELECT count(DISTINCT invoice) FROM b)) AS lift
FROM ranked r JOIN held h ON h.stock_code = r.stock_code JOIN held c ON c.stock_code = companion WHERE rank <= 10"""

CUSTOMER_FEATURE_HISTORY_SQL = f"""WITH {ANALYSIS_CTE},
months AS (SELECT unnest(generate_series(date_trunc('month', min(invoice_date)), date_trunc('month', max(invoice_date)), INTERVAL 1 MONTH)) AS m FROM lines),
core AS (SELECT m, customer_id, max(invoice_date) AS last, count(DISTINCT invoice) AS frequency, CAST(sum(revenue) AS DECIMAL(20,2)) AS monetary
         FROM months JOIN lines ON invoice_date < m + INTERVAL 1 MONTH GROUP BY 1, 2),
feat AS (SELECT *, (epoch_us(max(last) OVER (PARTITION BY m)) - epoch_us(last)) // 86400000000 AS recency FROM core),
scored AS (SELECT *, 6 - ntile(5) OVER (PARTITION BY m ORDER BY recency, customer_id) AS recency_score,
                  ntile(5) OVER (PARTITION BY m ORDER BY frequency, customer_id) AS frequency_score,
                  ntile(5) OVER (PARTITION BY m ORDER BY monetary, customer_id) AS monetary_score FROM feat)
SELECT strftime(m, '%Y-%m') AS snapshot_month, {_SCORES}, CAST(recency_score AS VARCHAR) || CAST(frequency_score AS VARCHAR) AS r_f_score,
       {_SEGMENT} AS segment FROM scored"""

COHORT_RETENTION_SQL = f"""WITH {ANALYSIS_CTE},
active AS (SELECT customer_id, date_trunc('month', invoice_date) AS m, sum(revenue) AS revenue FROM lines GROUP BY 1, 2),
joined AS (SELECT *, min(m) OVER (PARTITION BY customer_id) AS cohort FROM active),
sizes AS (SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM joined GROUP BY 1),
grid AS (SELECT cohort, cohort_size, unnest(generate_series(cohort, (SELECT max(m) FROM active), INTERVAL 1 MONTH)) AS m FROM sizes)
SELECT strftime(g.cohort, '%Y-%m') AS cohort_month, date_diff('month', g.cohort, g.m) AS months_since, any_value(cohort_size) AS cohort_size,
       count(customer_id) AS customers, 100.0 * count(customer_id) / any_value(cohort_size) AS retention_pct,
       coalesce(sum(revenue), 0) AS revenue
FROM grid g LEFT JOIN joined j ON j.cohort = g.cohort AND j.m = g.m GROUP BY g.cohort, g.m"""

# Every customer is looked at in every month.
REVENUE_CHANGE_DRIVERS_SQL = f"""WITH {ANALYSIS_CTE},
cents AS (SELECT customer_id, date_trunc('month', invoice_date) AS m, quantity * CAST(price AS DECIMAL(10,2)) AS revenue FROM analysis),
active AS (SELECT customer_id, m, sum(revenue) AS revenue FROM cents GROUP BY 1, 2),
months AS (SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS m FROM cents),
people AS (SELECT customer_id, min(m) AS first FROM active GROUP BY 1),
seen AS (
  SELECT months.m, p.customer_id, b.revenue AS previous, n.revenue AS revenue,
         CASE WHEN p.customer_id IS NULL THEN 'guest' WHEN n.m IS NULL THEN 'paused' WHEN p.first = months.m THEN 'new'
              WHEN b.m IS NULL THEN 'returned' ELSE 'kept' END AS driver
  FROM months CROSS JOIN people p
  LEFT JOIN active n ON n.customer_id IS NOT DISTINCT FROM p.customer_id AND n.m = months.m
  LEFT JOIN active b ON b.customer_id IS NOT DISTINCT FROM p.customer_id AND b.m = months.m - INTERVAL 1 MONTH
  WHERE n.m IS NOT NULL OR b.m IS NOT NULL
)
SELECT strftime(months.m, '%Y-%m') AS month, d.driver, count(customer_id) AS customers, coalesce(sum(previous), 0) AS previous_revenue,
       coalesce(sum(revenue), 0) AS revenue, coalesce(sum(revenue), 0) - coalesce(sum(previous), 0) AS revenue_change
FROM months CROSS JOIN (SELECT unnest(['new', 'kept', 'returned', 'paused', 'guest']) AS driver) d
LEFT JOIN seen ON seen.m = months.m AND seen.driver = d.driver GROUP BY months.m, d.driver"""

PRODUCT_MASTER_SQL = f"""WITH {ANALYSIS_CTE},
items AS (
  SELECT * FROM analysis
  WHERE price > 0 AND stock_code NOT IN ('POST', 'DOT', 'M', 'D', 'C2', 'AMAZONFEE', 'BANK CHARGES', 'CRUK')
),
spellings AS (
  SELECT stock_code, description, lower(regexp_replace(description, '[' || {_WS} || ']+', ' ', 'g')) AS same, count(*) AS n
  FROM items WHERE quantity > 0 AND description IS NOT NULL GROUP BY 1, 2, 3
),
best AS (
  SELECT stock_code, same FROM spellings GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY sum(n) DESC, min(description)) = 1
),
names AS (
  SELECT stock_code, description AS name FROM spellings JOIN best USING (stock_code, same)
  QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY n DESC, description) = 1
)
SELECT stock_code, any_value(name) AS name, min(invoice_date) FILTER (WHERE quantity > 0) AS first_sold,
       max(invoice_date) FILTER (WHERE quantity > 0) AS last_sold, median(price) FILTER (WHERE quantity > 0) AS median_price,
       sum(greatest(quantity, 0)) AS units_sold, sum(greatest(-quantity, 0)) AS units_returned,
       sum(quantity * CAST(price AS DECIMAL(10,2))) AS revenue
FROM items LEFT JOIN names USING (stock_code) GROUP BY stock_code"""

_DAYS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]
WEEKDAY_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT '{measure}' AS measure, year, "
    + ", ".join(f"CAST(max({measure}) FILTER (WHERE weekday_no = {i + 1}) AS DOUBLE) AS {day}" for i, day in enumerate(_DAYS))
    + f" FROM ({WEEKDAY_LINE_STATS_SQL}) GROUP BY year"
    for measure in ("median", "lines")
)

REVENUE_GROWTH_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT '{measure}' AS measure, year, " + ", ".join(f"max({measure}_pct) FILTER (WHERE month = {m}) AS m{m:02d}" for m in range(1, 13)) + f" FROM ({sql}) GROUP BY year"
    for measure, sql in (("mom", REVENUE_MOM_SQL), ("yoy", REVENUE_YOY_SQL))
)


def all_sql() -> dict[str, str]:
    """Query name -> reference SQL, for every query whose result the SQL fully states."""
    return {
        "clean_ledger": CLEAN_LEDGER_SQL,
        "invoice_headers": INVOICE_HEADERS_SQL,
        "sales_only_lines": SALES_ONLY_LINES_SQL,
        "non_product_free_lines": NON_PRODUCT_FREE_LINES_SQL,
        "anomaly_lines": ANOMALY_LINES_SQL,
        "duplicate_rows": DUPLICATE_ROWS_SQL,
        "duplicate_count": DUPLICATE_COUNT_SQL,
        "cleaning_funnel": CLEANING_FUNNEL_SQL,
        "sign_audit": SIGN_AUDIT_SQL,
        "column_profile": COLUMN_PROFILE_SQL,
        "numeric_summary": NUMERIC_SUMMARY_SQL,
        "categorical_profile": CATEGORICAL_PROFILE_SQL,
        "missingness_by_month": MISSINGNESS_BY_MONTH_SQL,
        "iqr_outliers": IQR_OUTLIERS_SQL,
        "quantity_box_stats_by_year": QUANTITY_BOX_STATS_BY_YEAR_SQL,
        "customers_by_country": CUSTOMERS_BY_COUNTRY_SQL,
        "countries_top_with_others": COUNTRIES_TOP_WITH_OTHERS_SQL,
        "guest_breakdown": GUEST_BREAKDOWN_SQL,
        "price_anomaly_descriptions": PRICE_ANOMALY_DESCRIPTIONS_SQL,
        "priciest_items": PRICIEST_ITEMS_SQL,
        "extreme_lines": EXTREME_LINES_SQL,
        "top_products_per_year": TOP_PRODUCTS_PER_YEAR_SQL,
        "top_customers": TOP_CUSTOMERS_SQL,
        "top_countries_per_year": TOP_COUNTRIES_PER_YEAR_SQL,
        "customer_revenue_summary": CUSTOMER_REVENUE_SUMMARY_SQL,
        "negative_revenue_customers": NEGATIVE_REVENUE_CUSTOMERS_SQL,
        "revenue_by_year": REVENUE_BY_YEAR_SQL,
        "revenue_by_month": REVENUE_BY_MONTH_SQL,
        "revenue_month_pivot": REVENUE_MONTH_PIVOT_SQL,
        "revenue_day_pivot": REVENUE_DAY_PIVOT_SQL,
        "months_per_year": MONTHS_PER_YEAR_SQL,
        "weekday_line_stats": WEEKDAY_LINE_STATS_SQL,
        "revenue_mom": REVENUE_MOM_SQL,
        "revenue_yoy": REVENUE_YOY_SQL,
        "rfm_core": RFM_CORE_SQL,
        "customer_recency": CUSTOMER_RECENCY_SQL,
        "customer_return_ratio": CUSTOMER_RETURN_RATIO_SQL,
        "customer_avg_order_value": CUSTOMER_AVG_ORDER_VALUE_SQL,
        "customer_tenure": CUSTOMER_TENURE_SQL,
        "interpurchase_days": INTERPURCHASE_DAYS_SQL,
        "rfm_ntile_scores": RFM_NTILE_SCORES_SQL,
        "rfm_qcut_scores": RFM_QCUT_SCORES_SQL,
        "rule_segments": RULE_SEGMENTS_SQL,
        "customer_rfm_features": CUSTOMER_RFM_FEATURES_SQL,
        "segment_distribution": SEGMENT_DISTRIBUTION_SQL,
        "segment_monthly_revenue": SEGMENT_MONTHLY_REVENUE_SQL,
        "model_input": MODEL_INPUT_SQL,
        "standardize_rfm": STANDARDIZE_RFM_SQL,
        "value_histogram": VALUE_HISTOGRAM_SQL,
        "density_curve": DENSITY_CURVE_SQL,
        "country_revenue_share": COUNTRY_REVENUE_SHARE_SQL,
        "ledger_summary": LEDGER_SUMMARY_SQL,
        "loaded_base_features": LOADED_BASE_FEATURES_SQL,
        "match_returns_to_sales": MATCH_RETURNS_TO_SALES_SQL,
        "products_bought_together": PRODUCTS_BOUGHT_TOGETHER_SQL,
        "cohort_retention": COHORT_RETENTION_SQL,
        "revenue_change_drivers": REVENUE_CHANGE_DRIVERS_SQL,
        "weekday_matrix": WEEKDAY_MATRIX_SQL,
        "revenue_growth_matrix": REVENUE_GROWTH_MATRIX_SQL,
    }
