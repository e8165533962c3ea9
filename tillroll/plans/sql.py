"""DuckDB SQL stating what the named queries return, over the raw tables
registered as views under their names (``retail_data1``, ``retail_data2``,
``product_details``, ``workbooks``). The tests run each statement next to the
Spark job of the same name and compare the rows.

The SQL is written independently of the Spark plans: plain joins, window
functions over whole tables and ``SELECT DISTINCT`` where the jobs use range
partitions, partial aggregates and map-side collapsing.
"""

from __future__ import annotations

from tillroll.functions.text import WHITESPACE
from tillroll.operators.cleaning import CATEGORY_ALIASES

FEED_COLUMNS_SQL = (
    "transaction_id, customer_id, customer_name, email, phone, city, product_id, product_name, "
    "category, price, quantity, discount, transaction_date, payment_method, payment_status, "
    "purchase_location"
)

# The white space set of the cleaning steps as a DuckDB string expression.
WHITESPACE_SQL = "(" + " || ".join(f"chr({ord(ch)})" for ch in WHITESPACE) + ")"


def parse_date_sql(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '-?[0-9]{{1,5}}([.][0-9]+)?') "
        f"THEN CAST(DATE '1899-12-30' + CAST(trunc(CAST({c} AS DOUBLE)) AS INTEGER) AS TIMESTAMP) "
        f"WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ]') THEN TRY_CAST({c} AS TIMESTAMP) "
        f"WHEN regexp_full_match({c}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') "
        f"THEN CAST(try_strptime({c}, '%m-%d-%Y') AS TIMESTAMP) END"
    )


def date_shape_sql(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NULL THEN 'missing' "
        f"WHEN regexp_full_match({c}, '-?[0-9]{{1,5}}([.][0-9]+)?') THEN 'serial' "
        f"WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ]') AND TRY_CAST({c} AS TIMESTAMP) IS NOT NULL "
        f"THEN 'datetime' "
        f"WHEN regexp_full_match({c}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') AND try_strptime({c}, '%m-%d-%Y') IS NOT NULL "
        f"THEN 'month_day_year' ELSE 'unparseable' END"
    )


def category_sql(c: str) -> str:
    cases = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in CATEGORY_ALIASES.items())
    return f"CASE {c} {cases} ELSE {c} END"


def strip_sql(c: str) -> str:
    return f"trim({c}, {WHITESPACE_SQL})"


def title_sql(c: str) -> str:
    return (
        f"array_to_string(list_transform(regexp_extract_all({c}, '(\\p{{L}}+|\\P{{L}}+)'), "
        f"lambda w: CASE WHEN regexp_matches(w, '^\\p{{L}}') THEN upper(w[1]) || lower(w[2:]) ELSE w END), '')"
    )


def nan_null_sql(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def revenue_sql(price: str, quantity: str, discount: str) -> str:
    x = f"({price} * {quantity} * (1 - {discount}))"
    return f"CASE WHEN isnan({x}) THEN NULL ELSE round_even({x} * 100, 0) / 100 END"


MONEY_SUM = "CAST(coalesce(sum(CAST(revenue AS DECIMAL(38,2))), 0) AS DOUBLE)"
VALID_DISCOUNT = "(discount BETWEEN 0 AND 1 AND NOT isnan(discount))"

COMBINED = f"""combined AS (
  SELECT {FEED_COLUMNS_SQL}, 'retail_data1' AS source FROM retail_data1
  UNION ALL
  SELECT {FEED_COLUMNS_SQL}, 'retail_data2' AS source FROM retail_data2
)"""

LOOKUP = f"""latest AS (
  SELECT product_id, max(updated_at) AS updated_at FROM product_details GROUP BY product_id
), lookup AS (
  SELECT p.product_id, max({nan_null_sql('p.price')}) AS price
  FROM product_details p JOIN latest l ON p.product_id = l.product_id AND p.updated_at = l.updated_at
  GROUP BY p.product_id
)"""

CALENDAR = """CAST(year(transaction_date) AS INTEGER) AS year,
    CAST(month(transaction_date) AS INTEGER) AS month,
    strftime(transaction_date, '%b') AS month_name,
    CAST(quarter(transaction_date) AS INTEGER) AS quarter,
    dayname(transaction_date) AS day_of_week,
    coalesce(dayofweek(transaction_date) IN (0, 6), false) AS is_weekend"""

CLEANED = f"""{COMBINED}, {LOOKUP}, deduped AS (
  SELECT DISTINCT * FROM combined WHERE payment_status = 'successful'
), repaired AS (
  SELECT d.transaction_id, d.customer_id, d.customer_name, d.email, d.phone, d.city, d.product_id,
    d.product_name, d.category, coalesce({nan_null_sql('d.price')}, l.price) AS price, d.quantity,
    d.discount, {parse_date_sql('d.transaction_date')} AS transaction_date, d.payment_method,
    d.payment_status, d.purchase_location, d.source
  FROM deduped d LEFT JOIN lookup l ON d.product_id = l.product_id
), masked AS (
  SELECT transaction_id, customer_id, {strip_sql('customer_name')} AS customer_name,
    {strip_sql('city')} AS city, product_id, {strip_sql(title_sql('product_name'))} AS product_name,
    {category_sql('category')} AS category, price, quantity, discount, transaction_date,
    payment_method, payment_status, {strip_sql('lower(purchase_location)')} AS purchase_location, source,
    substr(sha256(email), 1, 20) AS email_masked, substr(sha256(phone), 1, 20) AS phone_masked
  FROM repaired WHERE quantity > 0
), cleaned AS (
  SELECT *, {revenue_sql('price', 'quantity', 'discount')} AS revenue, {CALENDAR}
  FROM masked WHERE {VALID_DISCOUNT}
)"""

CLEANED_COLUMNS_SQL = (
    "transaction_id, customer_id, customer_name, city, product_id, product_name, category, price, "
    "quantity, discount, transaction_date, payment_method, payment_status, purchase_location, source, "
    "email_masked, phone_masked, revenue, year, month, month_name, quarter, day_of_week, is_weekend"
)

COMBINE_SOURCES = f"WITH {COMBINED} SELECT * FROM combined"
KEEP_SUCCESSFUL = f"WITH {COMBINED} SELECT * FROM combined WHERE payment_status = 'successful'"
DROP_EXACT_DUPLICATES = f"WITH {COMBINED} SELECT DISTINCT * FROM combined WHERE payment_status = 'successful'"
STANDARDIZE_DATES = f"""WITH {COMBINED}
SELECT * REPLACE ({parse_date_sql('transaction_date')} AS transaction_date) FROM combined"""
PRODUCT_PRICE_LOOKUP = f"WITH {LOOKUP} SELECT product_id, price FROM lookup ORDER BY product_id"
IMPUTE_PRICES = f"""WITH {COMBINED}, {LOOKUP}
SELECT c.* REPLACE (coalesce({nan_null_sql('c.price')}, l.price) AS price)
FROM combined c LEFT JOIN lookup l ON c.product_id = l.product_id"""
KEEP_POSITIVE_QUANTITY = f"WITH {COMBINED} SELECT * FROM combined WHERE quantity > 0"
STANDARDIZE_CATEGORIES = f"""WITH {COMBINED}
SELECT * REPLACE ({category_sql('category')} AS category) FROM combined"""
NORMALIZE_TEXT = f"""WITH {COMBINED}
SELECT * REPLACE ({strip_sql(title_sql('product_name'))} AS product_name,
  {strip_sql('lower(purchase_location)')} AS purchase_location,
  {strip_sql('customer_name')} AS customer_name, {strip_sql('city')} AS city)
FROM combined"""
MASK_PII = f"""WITH {COMBINED}
SELECT * EXCLUDE (email, phone), substr(sha256(email), 1, 20) AS email_masked,
  substr(sha256(phone), 1, 20) AS phone_masked
FROM combined"""
KEEP_VALID_DISCOUNT = f"WITH {COMBINED} SELECT * FROM combined WHERE {VALID_DISCOUNT}"
LINE_REVENUE = f"""WITH {COMBINED}, {LOOKUP}, imputed AS (
  SELECT c.* REPLACE (coalesce({nan_null_sql('c.price')}, l.price) AS price)
  FROM combined c LEFT JOIN lookup l ON c.product_id = l.product_id
)
SELECT *, {revenue_sql('price', 'quantity', 'discount')} AS revenue FROM imputed"""
CALENDAR_FEATURES = f"""WITH {COMBINED}, dated AS (
  SELECT * REPLACE ({parse_date_sql('transaction_date')} AS transaction_date) FROM combined
)
SELECT *, {CALENDAR} FROM dated"""
CLEAN_TRANSACTIONS = f"WITH {CLEANED} SELECT {CLEANED_COLUMNS_SQL} FROM cleaned"
INVALID_DISCOUNTS = f"""WITH {CLEANED}
SELECT * FROM masked WHERE NOT isnan(discount) AND (discount < 0 OR discount > 1)"""

CLEANING_AUDIT = f"""WITH {COMBINED}, grouped AS (
  SELECT {FEED_COLUMNS_SQL}, source, count(*) AS copies FROM combined GROUP BY ALL
), totals AS (
  SELECT sum(copies) AS raw,
    sum(CASE WHEN payment_status = 'successful' THEN copies ELSE 0 END) AS successful,
    count(*) FILTER (WHERE payment_status = 'successful') AS distinct_rows,
    count(*) FILTER (WHERE payment_status = 'successful' AND quantity > 0) AS quantity_rows,
    count(*) FILTER (WHERE payment_status = 'successful' AND quantity > 0 AND {VALID_DISCOUNT}) AS discount_rows
  FROM grouped
)
SELECT step, position, rows_before, rows_after, rows_before - rows_after AS dropped FROM (
  SELECT 'payment_status' AS step, 1 AS position, CAST(raw AS BIGINT) AS rows_before, CAST(successful AS BIGINT) AS rows_after FROM totals
  UNION ALL SELECT 'duplicate', 2, CAST(successful AS BIGINT), CAST(distinct_rows AS BIGINT) FROM totals
  UNION ALL SELECT 'quantity', 3, CAST(distinct_rows AS BIGINT), CAST(quantity_rows AS BIGINT) FROM totals
  UNION ALL SELECT 'discount', 4, CAST(quantity_rows AS BIGINT), CAST(discount_rows AS BIGINT) FROM totals
) ORDER BY position"""

REJECTED_ROWS = f"""WITH {COMBINED}, numbered AS (
  SELECT *, row_number() OVER (PARTITION BY {FEED_COLUMNS_SQL}, source) AS copy_no
  FROM combined WHERE payment_status = 'successful'
)
SELECT {FEED_COLUMNS_SQL}, source, 'payment_status' AS reason FROM combined
  WHERE payment_status IS DISTINCT FROM 'successful'
UNION ALL
SELECT {FEED_COLUMNS_SQL}, source, 'duplicate' FROM numbered WHERE copy_no > 1
UNION ALL
SELECT {FEED_COLUMNS_SQL}, source, 'quantity' FROM numbered WHERE copy_no = 1 AND NOT coalesce(quantity > 0, false)
UNION ALL
SELECT {FEED_COLUMNS_SQL}, source, 'discount' FROM numbered
  WHERE copy_no = 1 AND coalesce(quantity > 0, false) AND NOT coalesce({VALID_DISCOUNT}, false)"""

UNKNOWN_PRODUCTS = f"""WITH {COMBINED}
SELECT product_id, count(*) AS rows, count(*) FILTER (WHERE price IS NULL OR isnan(price)) AS missing_price_rows
FROM combined WHERE product_id IS NOT NULL
  AND product_id NOT IN (SELECT product_id FROM product_details)
GROUP BY product_id ORDER BY product_id"""

PAYMENT_RETRIES = f"""WITH {COMBINED}
SELECT transaction_id, count(*) AS attempts,
  count(*) FILTER (WHERE payment_status = 'successful') AS successful,
  count(*) FILTER (WHERE payment_status IS DISTINCT FROM 'successful') AS unsuccessful
FROM combined WHERE transaction_id IS NOT NULL GROUP BY transaction_id
HAVING count(*) FILTER (WHERE payment_status IS DISTINCT FROM 'successful') > 0
ORDER BY transaction_id"""

REPEATED_TRANSACTION_IDS = f"""WITH {COMBINED}
SELECT source, transaction_id, count(*) AS rows FROM combined WHERE transaction_id IS NOT NULL
GROUP BY source, transaction_id HAVING count(*) > 1 ORDER BY source, transaction_id"""

CATEGORY_VARIANT_COUNTS = f"""WITH {COMBINED}
SELECT source, category, {category_sql('category')} AS standard_category, count(*) AS rows
FROM combined GROUP BY source, category ORDER BY source, category"""

QUALITY_SUMMARY = f"""WITH {COMBINED}, repeated AS (
  SELECT source, count(*) AS repeated_ids FROM (
    SELECT source, transaction_id FROM combined WHERE transaction_id IS NOT NULL
    GROUP BY source, transaction_id HAVING count(*) > 1) GROUP BY source
)
SELECT c.source, count(*) AS rows,
  count(*) FILTER (WHERE price IS NULL OR isnan(price)) AS missing_price,
  count(*) FILTER (WHERE quantity < 0) AS negative_quantity,
  count(*) FILTER (WHERE quantity = 0) AS zero_quantity,
  count(DISTINCT category) AS category_variants,
  count(*) FILTER (WHERE transaction_date IS NOT NULL AND ({parse_date_sql('transaction_date')}) IS NULL) AS unparseable_dates,
  coalesce(any_value(r.repeated_ids), 0) AS repeated_ids,
  count(email) AS with_email, count(phone) AS with_phone
FROM combined c LEFT JOIN repeated r ON c.source = r.source
GROUP BY c.source ORDER BY c.source"""

RUN_SUMMARY = f"""WITH {CLEANED}
SELECT (SELECT count(*) FROM combined) AS raw_rows, count(*) AS cleaned_rows,
  {MONEY_SUM} AS total_revenue, count(DISTINCT customer_id) AS customers,
  count(DISTINCT product_name) AS products, count(DISTINCT city) AS cities,
  CAST(min(transaction_date) AS DATE) AS first_date, CAST(max(transaction_date) AS DATE) AS last_date
FROM cleaned"""

FEED_SHAPE = f"""WITH {CLEANED}
SELECT 'retail_data1' AS dataset, (SELECT count(*) FROM retail_data1) AS rows, 16 AS columns
UNION ALL SELECT 'retail_data2', (SELECT count(*) FROM retail_data2), 16
UNION ALL SELECT 'combined', (SELECT count(*) FROM combined), 17
UNION ALL SELECT 'cleaned', (SELECT count(*) FROM cleaned), 24"""

DUPLICATE_ROW_COUNT = """SELECT 'retail_data1' AS dataset,
  (SELECT count(*) FROM retail_data1) - (SELECT count(*) FROM (SELECT DISTINCT * FROM retail_data1)) AS duplicates
UNION ALL SELECT 'retail_data2',
  (SELECT count(*) FROM retail_data2) - (SELECT count(*) FROM (SELECT DISTINCT * FROM retail_data2))"""

QUANTITY_SIGN_COUNTS = f"""WITH {COMBINED}
SELECT source, count(*) FILTER (WHERE quantity < 0) AS negative, count(*) FILTER (WHERE quantity = 0) AS zero
FROM combined GROUP BY source ORDER BY source"""

PAYMENT_STATUS_COUNTS = f"""WITH {COMBINED}
SELECT source, payment_status, count(*) AS rows FROM combined WHERE payment_status IS NOT NULL
GROUP BY source, payment_status ORDER BY source, rows DESC, payment_status"""

DATE_FORMAT_CENSUS = f"""WITH {COMBINED}
SELECT source, {date_shape_sql('transaction_date')} AS shape, count(*) AS rows
FROM combined GROUP BY ALL ORDER BY source, shape"""

DISTINCT_CATEGORIES = f"""WITH {CLEANED}
SELECT DISTINCT 'raw' AS stage, category FROM combined
UNION ALL SELECT DISTINCT 'cleaned', category FROM cleaned"""

DISTINCT_PRODUCT_NAMES = f"""WITH {CLEANED}
SELECT DISTINCT 'raw' AS stage, product_name FROM combined
UNION ALL SELECT DISTINCT 'cleaned', product_name FROM cleaned"""

CORE_KPIS = f"""WITH {CLEANED}
SELECT {MONEY_SUM} AS total_revenue, count(DISTINCT transaction_id) AS transactions,
  count(DISTINCT customer_id) AS customers, avg(revenue) AS avg_order_value,
  avg(discount) AS avg_discount, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units_sold
FROM cleaned"""


def _revenue_by(key: str, order: str) -> str:
    return f"""WITH {CLEANED}
SELECT {key}, {MONEY_SUM} AS revenue FROM cleaned WHERE {key} IS NOT NULL
GROUP BY {key} ORDER BY {order}"""


REVENUE_BY_CATEGORY = _revenue_by("category", "revenue DESC, category")
REVENUE_BY_CITY = _revenue_by("city", "revenue DESC, city")
REVENUE_BY_PAYMENT_METHOD = _revenue_by("payment_method", "payment_method")
REVENUE_BY_CHANNEL = _revenue_by("purchase_location", "purchase_location")

PAYMENT_SHARE = f"""WITH {CLEANED}, r AS (
  SELECT payment_method, {MONEY_SUM} AS revenue FROM cleaned WHERE payment_method IS NOT NULL
  GROUP BY payment_method
)
SELECT payment_method, revenue,
  CASE WHEN sum(revenue) OVER () = 0 THEN NULL
       ELSE round_even(revenue * 100 / sum(revenue) OVER () * 10, 0) / 10 END AS share_pct
FROM r ORDER BY payment_method"""

MONTHLY_REVENUE = f"""WITH {CLEANED}
SELECT year, month, month_name, {MONEY_SUM} AS revenue FROM cleaned
WHERE transaction_date IS NOT NULL GROUP BY year, month, month_name ORDER BY year, month"""

MONTHLY_CATEGORY_REVENUE = f"""WITH {CLEANED}
SELECT year, month, month_name, category, {MONEY_SUM} AS revenue FROM cleaned
WHERE transaction_date IS NOT NULL AND category IS NOT NULL
GROUP BY year, month, month_name, category ORDER BY year, month, category"""

PRODUCT_PERFORMANCE = f"""WITH {CLEANED}
SELECT product_name, {MONEY_SUM} AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
  count(transaction_id) AS transactions
FROM cleaned WHERE product_name IS NOT NULL GROUP BY product_name ORDER BY revenue DESC, product_name"""

TOP_PRODUCTS = f"""WITH {CLEANED}, p AS (
  SELECT product_name, {MONEY_SUM} AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
    count(transaction_id) AS transactions
  FROM cleaned WHERE product_name IS NOT NULL GROUP BY product_name
)
SELECT *, CAST(row_number() OVER (ORDER BY revenue DESC, product_name) AS INTEGER) AS rank
FROM p ORDER BY rank LIMIT 10"""

WEEKEND_SPLIT = f"""WITH {CLEANED}
SELECT CASE WHEN is_weekend THEN 'Weekend' ELSE 'Weekday' END AS day_type, {MONEY_SUM} AS revenue
FROM cleaned GROUP BY ALL ORDER BY day_type"""

REVENUE_BY_DAY_OF_WEEK = f"""WITH {CLEANED}, days AS (
  SELECT * FROM (VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'),
    (5, 'Friday'), (6, 'Saturday'), (7, 'Sunday')) t(day_number, day_of_week)
), totals AS (
  SELECT day_of_week, {MONEY_SUM} AS revenue FROM cleaned WHERE transaction_date IS NOT NULL
  GROUP BY day_of_week
)
SELECT CAST(d.day_number AS INTEGER) AS day_number, d.day_of_week, t.revenue
FROM days d LEFT JOIN totals t ON d.day_of_week = t.day_of_week ORDER BY d.day_number"""

DISCOUNT_IMPACT = f"""WITH {CLEANED}
SELECT category, round_even(avg(discount) * 100 * 10, 0) / 10 AS avg_discount_pct,
  {MONEY_SUM} AS revenue, count(transaction_id) AS transactions
FROM cleaned WHERE category IS NOT NULL GROUP BY category ORDER BY category"""

CATEGORY_SPLIT = f"""WITH {CLEANED}, c AS (
  SELECT category, {MONEY_SUM} AS revenue, CAST(sum(quantity) AS BIGINT) AS units
  FROM cleaned WHERE category IS NOT NULL GROUP BY category
)
SELECT category, revenue, units,
  CASE WHEN sum(revenue) OVER () = 0 THEN NULL
       ELSE round_even(revenue * 100 / sum(revenue) OVER () * 10, 0) / 10 END AS share_pct
FROM c ORDER BY revenue DESC, category"""

MOM_GROWTH = f"""WITH {CLEANED}, m AS (
  SELECT year, month, month_name, {MONEY_SUM} AS revenue FROM cleaned
  WHERE transaction_date IS NOT NULL GROUP BY year, month, month_name
), g AS (
  SELECT *, lag(revenue) OVER (ORDER BY year, month) AS prev_revenue FROM m
)
SELECT year, month, month_name, revenue, prev_revenue,
  CASE WHEN prev_revenue IS NULL OR prev_revenue = 0 THEN NULL
       ELSE round_even((revenue - prev_revenue) / prev_revenue * 100 * 100, 0) / 100 END AS growth_pct
FROM g ORDER BY year, month"""

REGIONAL_INSIGHTS = f"""WITH {CLEANED}, d AS (
  SELECT 'city' AS dimension, city AS value, {MONEY_SUM} AS revenue FROM cleaned
    WHERE city IS NOT NULL GROUP BY city
  UNION ALL
  SELECT 'payment_method', payment_method, {MONEY_SUM} FROM cleaned
    WHERE payment_method IS NOT NULL GROUP BY payment_method
  UNION ALL
  SELECT 'purchase_location', purchase_location, {MONEY_SUM} FROM cleaned
    WHERE purchase_location IS NOT NULL GROUP BY purchase_location
)
SELECT dimension, value, revenue,
  CASE WHEN sum(revenue) OVER (PARTITION BY dimension) = 0 THEN NULL
       ELSE round_even(revenue * 100 / sum(revenue) OVER (PARTITION BY dimension) * 10, 0) / 10 END AS share_pct
FROM d ORDER BY dimension, value"""

CITY_CHANNEL_REVENUE = f"""WITH {CLEANED}, c AS (
  SELECT city, purchase_location, {MONEY_SUM} AS revenue FROM cleaned
  WHERE city IS NOT NULL AND purchase_location IS NOT NULL GROUP BY city, purchase_location
)
SELECT city, purchase_location, revenue,
  CASE WHEN sum(revenue) OVER (PARTITION BY city) = 0 THEN NULL
       ELSE round_even(revenue * 100 / sum(revenue) OVER (PARTITION BY city) * 10, 0) / 10 END AS share_pct
FROM c ORDER BY city, purchase_location"""

DISCOUNT_BAND_REVENUE = f"""WITH {CLEANED}, banded AS (
  SELECT *, CASE WHEN discount <= 0 THEN 'none' WHEN discount <= 0.10 THEN 'up to 10%'
    WHEN discount <= 0.25 THEN 'up to 25%' WHEN discount <= 1 THEN 'above 25%' END AS discount_band
  FROM cleaned WHERE category IS NOT NULL
)
SELECT category, discount_band, {MONEY_SUM} AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
  count(transaction_id) AS transactions,
  CAST(CASE discount_band WHEN 'none' THEN 1 WHEN 'up to 10%' THEN 2 WHEN 'up to 25%' THEN 3 ELSE 4 END AS INTEGER) AS band_order
FROM banded WHERE discount_band IS NOT NULL GROUP BY category, discount_band ORDER BY category, band_order"""

CUSTOMER_COHORTS = f"""WITH {CLEANED}, purchases AS (
  SELECT customer_id, year * 12 + month - 1 AS month_index, revenue FROM cleaned
  WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
), firsts AS (
  SELECT customer_id, min(month_index) AS cohort_index FROM purchases GROUP BY customer_id
), active AS (
  SELECT p.customer_id, p.month_index, f.cohort_index, sum(CAST(p.revenue AS DECIMAL(38,2))) AS revenue
  FROM purchases p JOIN firsts f ON p.customer_id = f.customer_id
  GROUP BY p.customer_id, p.month_index, f.cohort_index
)
SELECT CAST(cohort_index // 12 AS INTEGER) AS cohort_year, CAST(cohort_index % 12 + 1 AS INTEGER) AS cohort_month,
  CAST(month_index - cohort_index AS INTEGER) AS months_since, count(*) AS customers,
  CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS revenue
FROM active GROUP BY ALL ORDER BY cohort_year, cohort_month, months_since"""

SNAPSHOT_DATE = f"WITH {CLEANED} SELECT max(transaction_date) + INTERVAL 1 DAY AS snapshot FROM cleaned"

RFM = f"""{CLEANED}, snap AS (
  SELECT max(transaction_date) + INTERVAL 1 DAY AS snapshot FROM cleaned
), metrics AS (
  SELECT customer_id, max(transaction_date) AS last_purchase,
    CAST((epoch_us((SELECT snapshot FROM snap)) - epoch_us(max(transaction_date))) // 86400000000 AS BIGINT) AS recency,
    count(transaction_id) AS frequency, {MONEY_SUM} AS monetary
  FROM cleaned WHERE customer_id IS NOT NULL GROUP BY customer_id
), edges AS (
  SELECT quantile_cont(recency, 0.25) AS q1, quantile_cont(recency, 0.5) AS q2,
    quantile_cont(recency, 0.75) AS q3 FROM metrics
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY frequency, customer_id) AS f_rank,
    row_number() OVER (ORDER BY monetary, customer_id) AS m_rank, count(*) OVER () AS n
  FROM metrics
), scored AS (
  SELECT customer_id, recency, frequency, monetary,
    CAST(CASE WHEN recency IS NULL THEN NULL WHEN recency <= q1 THEN 4 WHEN recency <= q2 THEN 3
         WHEN recency <= q3 THEN 2 ELSE 1 END AS INTEGER) AS r_score,
    CAST(CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (4 * (f_rank - 1) + n - 2) // (n - 1)) END AS INTEGER) AS f_score,
    CAST(CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (4 * (m_rank - 1) + n - 2) // (n - 1)) END AS INTEGER) AS m_score
  FROM ranked, edges
), segments AS (
  SELECT *, r_score + f_score + m_score AS rfm_score,
    CASE WHEN r_score + f_score + m_score IS NULL THEN NULL
         WHEN r_score + f_score + m_score >= 10 THEN 'Champions'
         WHEN r_score + f_score + m_score >= 7 THEN 'Loyal Customers'
         WHEN r_score + f_score + m_score >= 5 THEN 'Potential Loyalists' ELSE 'At Risk' END AS segment
  FROM scored
)"""

RFM_METRICS = f"WITH {RFM} SELECT customer_id, last_purchase, recency, frequency, monetary FROM metrics"
RECENCY_QUARTILES = f"""WITH {RFM}
SELECT count(recency) AS customers, q1, q2, q3 FROM metrics, edges GROUP BY q1, q2, q3"""
CUSTOMER_RANKS = f"""WITH {RFM}
SELECT customer_id, f_rank AS frequency_rank, m_rank AS monetary_rank FROM ranked"""
RFM_SEGMENTS = f"WITH {RFM} SELECT * FROM segments"
SEGMENT_DISTRIBUTION = f"""WITH {RFM}
SELECT segment, count(*) AS customers FROM segments WHERE segment IS NOT NULL
GROUP BY segment ORDER BY customers DESC, segment"""

# Scores every quarter from scratch, from all purchases up to its end.
SEGMENT_MIGRATION = f"""WITH {CLEANED}, used AS (
  SELECT *, date_trunc('quarter', transaction_date) AS starts FROM cleaned
  WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
), known AS (
  SELECT q.starts, customer_id, max(transaction_date) AS last_purchase, count(transaction_id) AS frequency,
    coalesce(sum(CAST(revenue AS DECIMAL(38,2))), 0) AS monetary
  FROM (SELECT DISTINCT starts FROM used) q JOIN used u ON u.starts <= q.starts GROUP BY q.starts, customer_id
), aged AS (
  SELECT *, (epoch_us(max(last_purchase) OVER (PARTITION BY starts) + INTERVAL 1 DAY) - epoch_us(last_purchase))
    // 86400000000 AS recency FROM known
), edges AS (
  SELECT starts, count(*) AS n, quantile_cont(recency, [0.25, 0.5, 0.75]) AS q FROM aged GROUP BY starts
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY starts ORDER BY frequency, customer_id) AS f,
    row_number() OVER (PARTITION BY starts ORDER BY monetary, customer_id) AS m FROM aged JOIN edges USING (starts)
), scored AS (
  SELECT *, CASE WHEN recency <= q[1] THEN 4 WHEN recency <= q[2] THEN 3 WHEN recency <= q[3] THEN 2 ELSE 1 END
    + CASE WHEN n = 1 THEN 2 ELSE greatest(1, (4 * (f - 1) + n - 2) // (n - 1))
        + greatest(1, (4 * (m - 1) + n - 2) // (n - 1)) END AS score FROM ranked
), segments AS (
  SELECT *, CASE WHEN score >= 10 THEN 'Champions' WHEN score >= 7 THEN 'Loyal Customers'
    WHEN score >= 5 THEN 'Potential Loyalists' ELSE 'At Risk' END AS to_segment FROM scored
), moves AS (
  SELECT *, coalesce(lag(to_segment) OVER (PARTITION BY customer_id ORDER BY starts), 'New') AS from_segment FROM segments
)
SELECT CAST(year(starts) AS INTEGER) AS year, CAST(quarter(starts) AS INTEGER) AS quarter, from_segment, to_segment,
  count(*) AS customers
FROM moves GROUP BY ALL ORDER BY ALL"""

REPEAT_PURCHASE_INTERVALS = f"""WITH {RFM}, days AS (
  SELECT DISTINCT customer_id, CAST(transaction_date AS DATE) AS day FROM cleaned
  WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
), gaps AS (
  SELECT customer_id, day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap FROM days
)
SELECT s.segment, count(DISTINCT g.customer_id) AS customers, count(*) AS intervals,
  quantile_cont(g.gap, 0.25) AS q1, quantile_cont(g.gap, 0.5) AS q2, quantile_cont(g.gap, 0.75) AS q3
FROM gaps g JOIN segments s ON g.customer_id = s.customer_id
WHERE g.gap IS NOT NULL AND s.segment IS NOT NULL
GROUP BY s.segment ORDER BY s.segment"""

ARCHIVE_RAW = "SELECT path, length, sha256(content) AS sha256, content FROM workbooks"

DOUBLE_COUNTED_TRANSACTIONS = f"""WITH {CLEANED}, cents AS (
  SELECT transaction_id, source, CAST(revenue AS DECIMAL(38,2)) AS revenue FROM cleaned WHERE transaction_id IS NOT NULL
)
SELECT transaction_id, count(*) AS rows, count(DISTINCT source) AS sources,
  CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS revenue,
  CAST(coalesce(sum(revenue) - max(revenue), 0) AS DOUBLE) AS overstated
FROM cents GROUP BY transaction_id HAVING count(*) > 1 ORDER BY transaction_id"""

ALSO_BOUGHT = f"""WITH {CLEANED}, bought AS (
  SELECT DISTINCT customer_id, product_name FROM cleaned WHERE customer_id IS NOT NULL AND product_name IS NOT NULL
), sold AS (SELECT product_name, count(*) AS buyers FROM bought GROUP BY product_name
), pairs AS (
  SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS buyers
  FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_name < b.product_name GROUP BY ALL
)
SELECT product_a, product_b, p.buyers, a.buyers AS a_buyers, b.buyers AS b_buyers,
  p.buyers * (SELECT count(DISTINCT customer_id) FROM bought) / (a.buyers * b.buyers) AS lift
FROM pairs p JOIN sold a ON a.product_name = product_a JOIN sold b ON b.product_name = product_b
ORDER BY product_a, product_b"""


def price_at_sql(product: str, time: str) -> str:
    """The list price of a product at a time, as a scalar subquery."""
    return (
        f"(SELECT max(struct_pack(at := p.updated_at, price := coalesce({nan_null_sql('p.price')}, '-infinity'))).price "
        f"FROM product_details p WHERE p.product_id = {product} AND p.updated_at <= {time})"
    )


SALE_PRICE_AUDIT = f"""WITH {CLEANED.replace("WHERE payment_status = 'successful'", "WHERE payment_status = 'successful' AND NOT isnan(price)")},
listed AS (
  SELECT *, nullif({price_at_sql('c.product_id', 'c.transaction_date')}, '-infinity') AS list_price FROM cleaned c
), compared AS (
  SELECT product_id, price, list_price, CAST(revenue AS DECIMAL(38,2)) AS revenue,
    CAST({revenue_sql('list_price', 'quantity', 'discount')} AS DECIMAL(38,2)) AS list_revenue
  FROM listed WHERE list_price IS NOT NULL
)
SELECT product_id, count(*) AS rows, count(*) FILTER (price < list_price) AS below_rows,
  count(*) FILTER (price > list_price) AS above_rows, CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS revenue,
  CAST(coalesce(sum(list_revenue - revenue) FILTER (price < list_price), 0) AS DOUBLE) AS undercharged,
  CAST(coalesce(sum(revenue - list_revenue) FILTER (price > list_price), 0) AS DOUBLE) AS overcharged
FROM compared GROUP BY product_id ORDER BY product_id"""

DELIVERED = CLEANED.replace(COMBINED, f"""combined AS (
  SELECT {FEED_COLUMNS_SQL}, source, till, min(batch_time) AS batch_time
  FROM retail_deliveries WHERE payment_status = 'successful' GROUP BY ALL
)""").replace("d.source\n", "d.source, d.batch_time, d.till\n").replace(
    "purchase_location, source,\n", "purchase_location, source, batch_time, till,\n"
)
CLEAN_DELIVERIES = f"WITH {DELIVERED} SELECT {CLEANED_COLUMNS_SQL}, batch_time, till FROM cleaned"
LATE_ARRIVALS = f"""WITH {DELIVERED}, aged AS (
  SELECT *, greatest(0, datediff('month', transaction_date, batch_time)) AS months_late
  FROM cleaned WHERE transaction_date IS NOT NULL
)
SELECT source, year, month, count(*) AS rows, {MONEY_SUM} AS revenue, count(*) FILTER (months_late > 0) AS late_rows,
  CAST(coalesce(sum(CAST(revenue AS DECIMAL(38,2))) FILTER (months_late > 0), 0) AS DOUBLE) AS late_revenue,
  max(months_late) AS max_months_late
FROM aged GROUP BY source, year, month ORDER BY source, year, month"""
RESTATED_MONTHLY_REVENUE = f"""WITH {DELIVERED}, arrived AS (
  SELECT year, month, CAST(date_trunc('month', batch_time) AS DATE) AS report_month, revenue
  FROM cleaned WHERE transaction_date IS NOT NULL
), months AS (SELECT DISTINCT year, month, report_month FROM arrived)
SELECT m.year, m.month, m.report_month, count(*) FILTER (a.report_month = m.report_month) AS added_rows,
  CAST(coalesce(sum(CAST(revenue AS DECIMAL(38,2))) FILTER (a.report_month = m.report_month), 0) AS DOUBLE) AS added_revenue,
  {MONEY_SUM} AS revenue
FROM months m JOIN arrived a ON a.year = m.year AND a.month = m.month AND a.report_month <= m.report_month
GROUP BY m.year, m.month, m.report_month ORDER BY m.year, m.month, m.report_month"""

MONTHLY_REVENUE_OF_DELIVERIES = MONTHLY_REVENUE.replace(CLEANED, DELIVERED)
KPIS_AFTER_EACH_BATCH = f"""WITH {DELIVERED}, batches AS (SELECT DISTINCT batch_time FROM retail_deliveries)
SELECT b.batch_time, {MONEY_SUM} AS total_revenue, count(DISTINCT transaction_id) AS transactions,
  count(DISTINCT customer_id) AS customers,
  CAST(sum(CAST(revenue AS DECIMAL(38,2))) AS DOUBLE) / count(revenue) AS avg_order_value, avg(discount) AS avg_discount,
  CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units_sold
FROM batches b LEFT JOIN cleaned c ON c.batch_time <= b.batch_time GROUP BY b.batch_time ORDER BY b.batch_time"""

CUSTOMER_HISTORY = f"""WITH {CLEANED}, details AS (
  SELECT customer_id, CAST(transaction_date AS DATE) AS day, unnest(['city', 'email', 'phone']) AS attribute,
    unnest([city, email_masked, phone_masked]) AS value
  FROM cleaned WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
), daily AS (
  SELECT customer_id, attribute, day, value
  FROM (SELECT customer_id, attribute, day, value, count(*) AS n FROM details WHERE value IS NOT NULL GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY customer_id, attribute, day ORDER BY n DESC, value) = 1
), starts AS (
  SELECT * FROM daily
  QUALIFY value IS DISTINCT FROM lag(value) OVER (PARTITION BY customer_id, attribute ORDER BY day)
)
SELECT customer_id, attribute, value, day AS valid_from,
  lead(day) OVER (PARTITION BY customer_id, attribute ORDER BY day) - 1 AS valid_to
FROM starts"""

REPURCHASE_CURVE = f"""WITH {CLEANED}, days AS (
  SELECT DISTINCT customer_id, CAST(transaction_date AS DATE) AS day
  FROM cleaned WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
), waits AS (
  SELECT list_sort(list(day)) AS on_days, on_days[2] IS NOT NULL AS ended,
    coalesce(on_days[2], (SELECT max(day) FROM days)) - on_days[1] AS length
  FROM days GROUP BY customer_id
), curve AS (
  SELECT length, (SELECT count(*) FROM waits l WHERE l.length >= w.length) AS waiting, count(*) AS bought
  FROM waits w WHERE ended GROUP BY length
)
SELECT CAST(length AS INTEGER) AS days, waiting, bought,
  1 - (SELECT product(1 - e.bought / e.waiting) FROM curve e WHERE e.length <= c.length) AS share
FROM curve c ORDER BY days"""

REVENUE_ANOMALIES = f"""WITH {CLEANED}, used AS (
  SELECT category, CAST(transaction_date AS DATE) AS day, revenue
  FROM cleaned WHERE category IS NOT NULL AND transaction_date IS NOT NULL
), grid AS (
  SELECT category, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day, first_day
  FROM (SELECT DISTINCT category FROM used), (SELECT min(day) AS first_day, max(day) AS last_day FROM used)
), series AS (
  SELECT category, day, first_day, coalesce(sum(CAST(revenue AS DECIMAL(38,2))) * 100, 0)::BIGINT AS cents
  FROM grid LEFT JOIN used USING (category, day) GROUP BY ALL
), past AS (
  SELECT s.category, s.day, s.cents, median(p.cents) AS expected, list(p.cents) AS cents_before
  FROM series s JOIN series p ON p.category = s.category AND p.day < s.day AND p.day >= s.day - 84 AND (s.day - p.day) % 7 = 0
  WHERE s.day - 84 >= s.first_day GROUP BY ALL
), judged AS (
  SELECT *, list_median(list_transform(cents_before, lambda c: abs(c - expected))) AS spread FROM past
)
SELECT category, day, cents / 100 AS revenue, expected / 100 AS expected, spread / 100 AS spread
FROM judged WHERE spread > 0 AND abs(cents - expected) > 5 * spread"""

# Statements by query name.
QUERIES: dict[str, str] = {
    "combine_sources": COMBINE_SOURCES,
    "keep_successful": KEEP_SUCCESSFUL,
    "drop_exact_duplicates": DROP_EXACT_DUPLICATES,
    "standardize_dates": STANDARDIZE_DATES,
    "product_price_lookup": PRODUCT_PRICE_LOOKUP,
    "impute_prices": IMPUTE_PRICES,
    "keep_positive_quantity": KEEP_POSITIVE_QUANTITY,
    "standardize_categories": STANDARDIZE_CATEGORIES,
    "normalize_text": NORMALIZE_TEXT,
    "mask_pii": MASK_PII,
    "keep_valid_discount": KEEP_VALID_DISCOUNT,
    "line_revenue": LINE_REVENUE,
    "calendar_features": CALENDAR_FEATURES,
    "clean_transactions": CLEAN_TRANSACTIONS,
    "invalid_discounts": INVALID_DISCOUNTS,
    "cleaning_audit": CLEANING_AUDIT,
    "rejected_rows": REJECTED_ROWS,
    "unknown_products": UNKNOWN_PRODUCTS,
    "payment_retries": PAYMENT_RETRIES,
    "repeated_transaction_ids": REPEATED_TRANSACTION_IDS,
    "category_variant_counts": CATEGORY_VARIANT_COUNTS,
    "quality_summary": QUALITY_SUMMARY,
    "run_summary": RUN_SUMMARY,
    "retail_batch_run": RUN_SUMMARY,
    "feed_shape": FEED_SHAPE,
    "duplicate_row_count": DUPLICATE_ROW_COUNT,
    "quantity_sign_counts": QUANTITY_SIGN_COUNTS,
    "payment_status_counts": PAYMENT_STATUS_COUNTS,
    "date_format_census": DATE_FORMAT_CENSUS,
    "distinct_categories": DISTINCT_CATEGORIES,
    "distinct_product_names": DISTINCT_PRODUCT_NAMES,
    "core_kpis": CORE_KPIS,
    "revenue_by_category": REVENUE_BY_CATEGORY,
    "revenue_by_city": REVENUE_BY_CITY,
    "monthly_revenue": MONTHLY_REVENUE,
    "product_performance": PRODUCT_PERFORMANCE,
    "top_products": TOP_PRODUCTS,
    "revenue_by_payment_method": REVENUE_BY_PAYMENT_METHOD,
    "payment_share": PAYMENT_SHARE,
    "revenue_by_channel": REVENUE_BY_CHANNEL,
    "weekend_split": WEEKEND_SPLIT,
    "revenue_by_day_of_week": REVENUE_BY_DAY_OF_WEEK,
    "discount_impact": DISCOUNT_IMPACT,
    "monthly_category_revenue": MONTHLY_CATEGORY_REVENUE,
    "category_split": CATEGORY_SPLIT,
    "mom_growth": MOM_GROWTH,
    "regional_insights": REGIONAL_INSIGHTS,
    "city_channel_revenue": CITY_CHANNEL_REVENUE,
    "customer_cohorts": CUSTOMER_COHORTS,
    "discount_band_revenue": DISCOUNT_BAND_REVENUE,
    "double_counted_transactions": DOUBLE_COUNTED_TRANSACTIONS,
    "also_bought": ALSO_BOUGHT,
    "sale_price_audit": SALE_PRICE_AUDIT,
    "clean_deliveries": CLEAN_DELIVERIES,
    "late_arrivals": LATE_ARRIVALS,
    "restated_monthly_revenue": RESTATED_MONTHLY_REVENUE,
    "customer_history": CUSTOMER_HISTORY,
    "repurchase_curve": REPURCHASE_CURVE,
    "revenue_anomalies": REVENUE_ANOMALIES,
    "snapshot_date": SNAPSHOT_DATE,
    "rfm_metrics": RFM_METRICS,
    "recency_quartiles": RECENCY_QUARTILES,
    "customer_ranks": CUSTOMER_RANKS,
    "rfm_segments": RFM_SEGMENTS,
    "segment_migration": SEGMENT_MIGRATION,
    "segment_distribution": SEGMENT_DISTRIBUTION,
    "repeat_purchase_intervals": REPEAT_PURCHASE_INTERVALS,
    "archive_raw": ARCHIVE_RAW,
}
