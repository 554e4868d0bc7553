"""Independent check SQL (DuckDB dialect) that recomputes queries apart from the Spark code.

Each statement reads the raw tables under their own names (``raw_orders``,
``raw_order_items``, ...). Rounding "half away from zero" is done in integer
arithmetic on cents and counts, so the check does not depend on how an
engine rounds a binary double. Only queries whose every output column is
fixed by the data get a statement here (no open surrogate keys).
"""

from __future__ import annotations

from ..sources.raw import RAW_SCHEMAS
from ..sources.staging import NULL_TOKENS


def _clean(col: str) -> str:
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
    return (f"CASE WHEN {col} IN ({tokens}) THEN NULL "
            f"ELSE translate({col}, chr(9) || chr(13) || chr(10), '   ') END")


def _staged(table: str) -> str:
    cols = []
    for part in RAW_SCHEMAS[table].split(", "):
        name, typ = part.split(" ", 1)
        cols.append(f"{_clean(name)} AS {name}" if typ == "string" else name)
    return f"SELECT {', '.join(cols)} FROM {table}"


def rdiv(num: str, den: str, places: int) -> str:
    """Exact num / den rounded half away from zero to ``places`` (NULL when den is 0 or NULL)."""
    s = 10 ** places
    n, d = f"CAST(({num}) AS HUGEINT)", f"CAST(({den}) AS HUGEINT)"
    return (f"(CASE WHEN {d} = 0 THEN NULL ELSE "
            f"CAST(sign({n}) * ((2 * abs({n}) * {s} + {d}) // (2 * {d})) AS DOUBLE) / {s} END)")


def cents(expr: str) -> str:
    return f"CAST(round(({expr}) * 100) AS HUGEINT)"


def days(a: str, b: str) -> str:
    return f"CAST(trunc((epoch({b}) - epoch({a})) / 86400.0) AS INTEGER)"


def _ts(col: str) -> str:
    return f"strptime({col}, '%Y-%m-%d %H:%M:%S')"


def _key(ts: str) -> str:
    return f"(year({ts}) * 10000 + month({ts}) * 100 + day({ts}))"


STAGED = ",\n".join(f"s_{t[4:]} AS ({_staged(t)})" for t in RAW_SCHEMAS)

# Staged tables, cleaned dimensions, order lifecycle, latest review and the
# sales items (order-item fact joined to its customer, product and seller).
SALES_ITEMS_SQL = f"""
{STAGED},
dc AS (SELECT row_number() OVER () AS customer_key, customer_id, customer_unique_id,
              customer_zip_code_prefix AS customer_zip_code,
              lower(trim(customer_city, ' ')) AS customer_city,
              upper(trim(customer_state, ' ')) AS customer_state FROM s_customers),
dp AS (SELECT p.product_id,
              CASE WHEN p.product_category_name IS NULL THEN NULL
                   ELSE coalesce(t.product_category_name_english, p.product_category_name) END
                AS category_name_en
       FROM s_products p LEFT JOIN s_category_translation t
         ON p.product_category_name = t.product_category_name),
ds AS (SELECT seller_id, lower(trim(seller_city, ' ')) AS seller_city,
              upper(trim(seller_state, ' ')) AS seller_state FROM s_sellers),
st AS (SELECT DISTINCT order_status FROM s_orders WHERE order_status IS NOT NULL),
lc AS (SELECT order_id, customer_id, order_status,
              {_ts('order_purchase_timestamp')} AS pt,
              {_ts('order_delivered_customer_date')} AS dt,
              {_ts('order_estimated_delivery_date')} AS et FROM s_orders),
lr AS (SELECT order_id, review_score FROM (
         SELECT order_id, review_score, row_number() OVER (PARTITION BY order_id
           ORDER BY {_ts('review_creation_date')} DESC NULLS FIRST, review_id ASC NULLS LAST,
                    review_score ASC NULLS LAST) AS rn
         FROM s_reviews WHERE order_id IS NOT NULL) WHERE rn = 1),
fi AS (SELECT i.order_id, i.order_item_id, i.price, i.freight_value AS shipping_cost,
              i.price + i.freight_value AS total_order_value,
              lc.pt AS purchase_timestamp, lc.dt AS delivered_timestamp,
              {_key('lc.pt')} AS purchase_date_key,
              {days('lc.pt', 'lc.dt')} AS delivery_days_actual,
              {days('lc.pt', 'lc.et')} AS delivery_days_estimated,
              {days('lc.et', 'lc.dt')} AS delivery_delay_days,
              lc.dt > lc.et AS is_late_delivery,
              lc.order_status AS order_status_raw, lr.review_score,
              dc.customer_key, dc.customer_unique_id, dc.customer_zip_code, dc.customer_city,
              dc.customer_state, dp.product_id, dp.category_name_en,
              ds.seller_id, ds.seller_city, ds.seller_state
       FROM s_order_items i
       JOIN lc ON i.order_id = lc.order_id
       JOIN dc ON lc.customer_id = dc.customer_id
       JOIN dp ON i.product_id = dp.product_id
       JOIN ds ON i.seller_id = ds.seller_id
       JOIN st ON lc.order_status = st.order_status
       LEFT JOIN lr ON lr.order_id = i.order_id),
d AS (SELECT * FROM fi WHERE order_status_raw = 'delivered'),
cal AS (SELECT CAST(strftime(x, '%Y%m%d') AS INTEGER) AS date_key, year(x) AS year,
               quarter(x) AS quarter, month(x) AS month, strftime(x, '%B') AS month_name
        FROM (SELECT unnest(range(DATE '2016-01-01', DATE '2020-01-01', INTERVAL 1 DAY)) AS x)),
dd AS (SELECT d.*, cal.year, cal.quarter, cal.month, cal.month_name
       FROM d JOIN cal ON d.purchase_date_key = cal.date_key),
pay AS (SELECT p.order_id, p.payment_type, p.payment_installments, p.payment_value,
               {_key(_ts('o.order_purchase_timestamp'))} AS purchase_date_key
        FROM s_payments p JOIN s_orders o ON p.order_id = o.order_id
        JOIN dc ON o.customer_id = dc.customer_id
        WHERE p.payment_type IS NOT NULL)
"""


def _with(body: str) -> str:
    return f"WITH {SALES_ITEMS_SQL}\n{body}"


MONTHLY_SQL = """
m AS (SELECT year, quarter, month, month_name,
             count(DISTINCT order_id) AS orders, count(DISTINCT customer_unique_id) AS people,
             sum(price) AS price_sum, sum(shipping_cost) AS ship_sum,
             sum(total_order_value) AS value_sum, count(*) AS items,
             sum(review_score) AS rev_sum, count(review_score) AS rev_n,
             count(*) FILTER (WHERE is_late_delivery) AS late,
             count(delivered_timestamp) AS arrived
      FROM dd GROUP BY ALL)
"""

EXECUTIVE_SUMMARY_BODY = f"""
SELECT year, quarter, month, month_name, orders AS total_orders, people AS unique_customers,
       CAST(price_sum AS DOUBLE) AS gross_revenue, CAST(ship_sum AS DOUBLE) AS total_shipping_cost,
       CAST(value_sum AS DOUBLE) AS net_revenue,
       {rdiv(cents('value_sum'), '100 * items', 2)} AS avg_order_value,
       {rdiv('rev_sum', 'rev_n', 2)} AS avg_satisfaction_score,
       late AS late_deliveries,
       {rdiv('100 * (arrived - late)', 'arrived', 2)} AS on_time_delivery_rate,
       {rdiv('100 * ' + cents('ship_sum'), cents('value_sum'), 2)} AS shipping_cost_ratio
FROM m"""

EXECUTIVE_SUMMARY_SQL = _with(f", {MONTHLY_SQL} {EXECUTIVE_SUMMARY_BODY} ORDER BY year, month")

MONTHLY_TRENDS_BODY = f"""
SELECT year, month, month_name, quarter, make_date(year, month, 1) AS month_date,
       orders, people AS customers, CAST(price_sum AS DOUBLE) AS revenue,
       CAST(ship_sum AS DOUBLE) AS shipping, CAST(value_sum AS DOUBLE) AS total_value,
       {rdiv('rev_sum', 'rev_n', 2)} AS avg_review, late AS late_count, arrived AS delivered_count,
       {rdiv('100 * (arrived - late)', 'arrived', 2)} AS otd_rate,
       CAST(lag(price_sum) OVER (ORDER BY year, month) AS DOUBLE) AS prev_month_revenue,
       lag(orders) OVER (ORDER BY year, month) AS prev_month_orders,
       CAST(sum(price_sum) OVER (PARTITION BY year ORDER BY month
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS ytd_revenue,
       CAST(sum(orders) OVER (PARTITION BY year ORDER BY month
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS ytd_orders
FROM m"""

MONTHLY_TRENDS_SQL = _with(f", {MONTHLY_SQL} {MONTHLY_TRENDS_BODY} ORDER BY year, month")

REVENUE_TRENDS_BODY = f"""
WITH g AS (SELECT *, lag(value_sum, 1) OVER (ORDER BY year, month) AS prev,
             lag(value_sum, 12) OVER (ORDER BY year, month) AS prev12,
             sum(value_sum) OVER (PARTITION BY year ORDER BY month
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd FROM m)
SELECT year, quarter, month, month_name, orders AS total_orders, people AS unique_customers,
       CAST(price_sum AS DOUBLE) AS gross_revenue, CAST(ship_sum AS DOUBLE) AS total_shipping_cost,
       CAST(value_sum AS DOUBLE) AS total_revenue,
       {rdiv(cents('value_sum'), '100 * items', 2)} AS avg_order_value,
       {rdiv('rev_sum', 'rev_n', 2)} AS avg_review_score,
       CAST(prev AS DOUBLE) AS prev_month_revenue,
       {rdiv('100 * (' + cents('value_sum') + ' - ' + cents('prev') + ')', cents('prev'), 2)} AS mom_growth_pct,
       CAST(prev12 AS DOUBLE) AS same_month_prev_year_revenue,
       {rdiv('100 * (' + cents('value_sum') + ' - ' + cents('prev12') + ')', cents('prev12'), 2)} AS yoy_growth_pct,
       CAST(ytd AS DOUBLE) AS ytd_revenue
FROM g"""

REVENUE_TRENDS_SQL = _with(f", {MONTHLY_SQL}, rt AS ({REVENUE_TRENDS_BODY}) SELECT * FROM rt ORDER BY year, month")

SALES_OVERVIEW_SQL = _with(f"""
SELECT count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_key) AS total_customers,
       CAST(sum(total_order_value) AS DOUBLE) AS gross_revenue,
       {rdiv(cents('sum(total_order_value)'), '100 * count(*)', 2)} AS avg_order_value,
       {rdiv('sum(review_score)', 'count(review_score)', 2)} AS avg_review_score,
       {rdiv('sum(delivery_days_actual)', 'count(delivery_days_actual)', 1)} AS avg_delivery_days,
       count(*) FILTER (WHERE is_late_delivery) AS late_deliveries
FROM d""")

YEARLY_SALES_SQL = _with(f"""
SELECT year, count(DISTINCT order_id) AS orders, count(DISTINCT customer_unique_id) AS customers,
       {rdiv(cents('sum(total_order_value)'), '100', 0)} AS revenue
FROM dd GROUP BY year ORDER BY year""")

MONTHLY_SALES_SQL = _with(f"""
SELECT make_date(year, month, 1) AS month_date, year, month, count(DISTINCT order_id) AS orders,
       {rdiv(cents('sum(total_order_value)'), '100', 0)} AS revenue,
       {rdiv('sum(review_score)', 'count(review_score)', 2)} AS avg_review
FROM dd GROUP BY year, month ORDER BY year, month""")

QUARTERLY_SALES_SQL = _with(f"""
SELECT year, quarter, {rdiv(cents('sum(total_order_value)'), '100', 0)} AS revenue,
       count(DISTINCT order_id) AS orders
FROM dd GROUP BY year, quarter ORDER BY year, quarter""")

HEADLINE_KPIS_SQL = _with(f"""
SELECT {rdiv(cents('sum(total_order_value)'), '100000000', 2)} AS revenue_m,
       count(DISTINCT order_id) AS total_orders,
       {rdiv('sum(review_score)', 'count(review_score)', 2)} AS avg_review,
       {rdiv('100 * (count(delivered_timestamp) - count(*) FILTER (WHERE is_late_delivery))',
             'count(delivered_timestamp)', 2)} AS otd_rate
FROM d""")

GEO_CTE = f"""
geo AS (SELECT zip, lat, lng FROM (
          SELECT geolocation_zip_code_prefix AS zip, geolocation_lat AS lat, geolocation_lng AS lng,
                 row_number() OVER (PARTITION BY geolocation_zip_code_prefix ORDER BY
                   geolocation_lat ASC NULLS LAST, geolocation_lng ASC NULLS LAST,
                   geolocation_city ASC NULLS LAST, geolocation_state ASC NULLS LAST) AS rn
          FROM s_geolocation WHERE geolocation_zip_code_prefix IS NOT NULL) WHERE rn = 1)"""

GEO_PERFORMANCE_BODY = f"""
SELECT customer_state AS state, lat AS avg_latitude, lng AS avg_longitude,
       count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_unique_id) AS unique_customers,
       CAST(sum(total_order_value) AS DOUBLE) AS total_revenue,
       {rdiv(cents('sum(total_order_value)'), '100 * count(*)', 2)} AS avg_order_value,
       {rdiv('sum(delivery_days_actual)', 'count(delivery_days_actual)', 1)} AS avg_delivery_days,
       {rdiv('100 * count(*) FILTER (WHERE is_late_delivery)', 'count(delivered_timestamp)', 2)} AS late_delivery_pct,
       {rdiv('sum(review_score)', 'count(review_score)', 2)} AS avg_review_score,
       {rdiv(cents('sum(shipping_cost)'), '100 * count(*)', 2)} AS avg_shipping_cost
FROM d LEFT JOIN geo ON d.customer_zip_code = geo.zip
GROUP BY customer_state, lat, lng"""

GEO_PERFORMANCE_SQL = _with(f", {GEO_CTE} {GEO_PERFORMANCE_BODY}")

LOGISTICS_PERFORMANCE_SQL = _with(f""",
a AS (SELECT *, CASE WHEN price > 0 THEN
        CAST(sign(shipping_cost) * ((2 * abs({cents('shipping_cost')}) * 100 * 10000000000 + {cents('price')})
             // (2 * {cents('price')})) AS HUGEINT) END AS ratio_e10
      FROM d WHERE delivered_timestamp IS NOT NULL)
SELECT customer_state, count(*) AS total_deliveries,
       {rdiv('sum(delivery_days_actual)', 'count(delivery_days_actual)', 1)} AS avg_delivery_days,
       {rdiv('sum(delivery_days_estimated)', 'count(delivery_days_estimated)', 1)} AS avg_estimated_days,
       count(*) FILTER (WHERE is_late_delivery) AS late_deliveries,
       {rdiv('100 * count(*) FILTER (WHERE is_late_delivery)', 'count(*)', 2)} AS late_delivery_pct,
       {rdiv('sum(delivery_delay_days) FILTER (WHERE is_late_delivery)',
             'count(delivery_delay_days) FILTER (WHERE is_late_delivery)', 1)} AS avg_delay_days_when_late,
       {rdiv(cents('sum(shipping_cost)'), '100 * count(*)', 2)} AS avg_shipping_cost,
       {rdiv('sum(ratio_e10)', '10000000000 * count(ratio_e10)', 2)} AS shipping_cost_ratio_pct,
       {rdiv('sum(review_score)', 'count(review_score)', 2)} AS avg_review_score
FROM a GROUP BY customer_state""")

COHORT_RETENTION_SQL = _with(f""",
act AS (SELECT DISTINCT customer_unique_id, date_trunc('month', purchase_timestamp) AS am
        FROM d WHERE purchase_timestamp IS NOT NULL),
co AS (SELECT customer_unique_id, min(am) AS cm FROM act GROUP BY 1),
c AS (SELECT CAST(co.cm AS DATE) AS cohort_month,
             CAST(datediff('month', co.cm, act.am) AS INTEGER) AS month_number,
             count(*) AS active_customers
      FROM act JOIN co USING (customer_unique_id) GROUP BY 1, 2)
SELECT cohort_month, month_number, active_customers,
       max(active_customers) FILTER (WHERE month_number = 0) OVER (PARTITION BY cohort_month) AS cohort_size,
       {rdiv('100 * active_customers',
             'max(active_customers) FILTER (WHERE month_number = 0) OVER (PARTITION BY cohort_month)', 2)}
         AS retention_rate_pct
FROM c ORDER BY 1, 2""")

MARKET_BASKET_SQL = _with(f""",
b AS (SELECT DISTINCT order_id, category_name_en AS cat FROM d WHERE category_name_en IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS baskets FROM b),
p AS (SELECT x.cat AS product_a, y.cat AS product_b, count(*) AS co_occurrence_count
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.cat < y.cat GROUP BY 1, 2)
SELECT product_a, product_b, co_occurrence_count,
       {rdiv('100 * co_occurrence_count', '(SELECT baskets FROM n)', 4)} AS support_pct
FROM p WHERE co_occurrence_count >= 10""")

PARETO_ANALYSIS_SQL = _with(f""",
c AS (SELECT category_name_en AS category, count(DISTINCT order_id) AS total_orders,
             sum(price) AS rev, sum(review_score) AS rs, count(review_score) AS rn
      FROM d WHERE category_name_en IS NOT NULL GROUP BY 1),
w AS (SELECT *, sum(rev) OVER () AS grand,
             sum(rev) OVER (ORDER BY rev DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             row_number() OVER (ORDER BY rev DESC, category ASC) AS rank_position,
             count(*) OVER () AS n FROM c)
SELECT category, total_orders, CAST(rev AS DOUBLE) AS total_revenue,
       {rdiv('rs', 'rn', 2)} AS avg_review_score, CAST(grand AS DOUBLE) AS grand_total_revenue,
       CAST(cum AS DOUBLE) AS cumulative_revenue, CAST(rank_position AS INTEGER) AS rank_position,
       n AS total_categories,
       {rdiv('100 * ' + cents('rev'), cents('grand'), 2)} AS revenue_share_pct,
       {rdiv('100 * ' + cents('cum'), cents('grand'), 2)} AS cumulative_revenue_pct,
       {rdiv('100 * rank_position', 'n', 2)} AS category_percentile,
       CASE WHEN {cents('cum')} * 100 <= {cents('grand')} * 80 THEN 'Star (Top 80%)'
            ELSE 'Long Tail' END AS pareto_classification
FROM w""")

PAYMENT_ANALYSIS_SQL = _with(f""",
pm AS (SELECT payment_type, cal.year, cal.month, payment_value, payment_installments
       FROM pay JOIN cal ON pay.purchase_date_key = cal.date_key),
g AS (SELECT payment_type, year, month, count(*) AS transaction_count, sum(payment_value) AS tot,
             sum(payment_installments) AS inst, max(payment_installments) AS max_installments,
             quantile_cont(CAST(payment_value AS DOUBLE), 0.5) AS med FROM pm GROUP BY 1, 2, 3)
SELECT payment_type, year, month, transaction_count, CAST(tot AS DOUBLE) AS total_payment_value,
       CAST(tot AS DOUBLE) / transaction_count AS avg_payment_value,
       CAST(inst AS DOUBLE) / transaction_count AS avg_installments,
       CAST(max_installments AS INTEGER) AS max_installments,
       round(med, 3) AS median_payment_value,
       {rdiv('100 * ' + cents('tot'), cents('sum(tot) OVER (PARTITION BY year, month)'), 2)} AS payment_share_pct
FROM g""")

PAYMENT_MIX_SQL = _with(f""",
g AS (SELECT payment_type, count(DISTINCT order_id) AS transactions,
             {rdiv(cents('sum(payment_value)'), '100', 0)} AS total_value,
             {rdiv(cents('sum(payment_value)'), '100 * count(payment_value)', 2)} AS avg_value,
             {rdiv('sum(payment_installments)', 'count(payment_installments)', 1)} AS avg_installments
      FROM pay GROUP BY 1)
SELECT payment_type, transactions, total_value,
       {rdiv('100 * total_value', 'sum(total_value) OVER ()', 1)} AS value_share_pct,
       avg_value, avg_installments FROM g""")

INSTALLMENT_DISTRIBUTION_SQL = _with(f"""
SELECT payment_installments, count(*) AS transactions,
       {rdiv(cents('sum(payment_value)'), '100 * count(payment_value)', 2)} AS avg_value
FROM pay WHERE payment_type = 'credit_card' AND payment_installments BETWEEN 1 AND 12
GROUP BY 1 ORDER BY 1""")

TOP_CATEGORIES_SQL = _with(f""",
c AS (SELECT category_name_en AS category, count(DISTINCT order_id) AS orders,
             {rdiv(cents('sum(price)'), '100', 0)} AS revenue,
             {rdiv(cents('sum(price)'), '100 * count(price)', 2)} AS avg_price,
             {rdiv('sum(review_score)', 'count(review_score)', 2)} AS avg_review
      FROM d WHERE category_name_en IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, category) AS INTEGER) AS rank, category,
       orders, revenue, avg_price, avg_review
FROM c ORDER BY revenue DESC, category LIMIT 20""")

PARETO_CURVE_SQL = _with(f""",
c AS (SELECT category_name_en AS category, {rdiv(cents('sum(price)'), '100', 0)} AS revenue
      FROM d WHERE category_name_en IS NOT NULL GROUP BY 1)
SELECT category, revenue, CAST(row_number() OVER (ORDER BY revenue DESC, category) AS INTEGER) AS rank,
       100.0 * sum(revenue) OVER (ORDER BY revenue DESC, category
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
             / sum(revenue) OVER () AS cumulative_pct,
       100.0 * row_number() OVER (ORDER BY revenue DESC, category) / count(*) OVER () AS rank_pct
FROM c""")

DELIVERY_SPEED_REVIEWS_SQL = _with(f""",
b AS (SELECT CASE WHEN delivery_days_actual <= 5 THEN '0-5 days'
                  WHEN delivery_days_actual <= 10 THEN '6-10 days'
                  WHEN delivery_days_actual <= 20 THEN '11-20 days' ELSE '20+ days' END AS delivery_bucket,
             delivery_days_actual AS dd, review_score FROM d WHERE delivery_days_actual IS NOT NULL)
SELECT delivery_bucket, {rdiv('sum(review_score)', 'count(review_score)', 2)} AS avg_review,
       count(*) AS orders, CAST(row_number() OVER (ORDER BY min(dd)) AS INTEGER) AS bucket_order
FROM b GROUP BY delivery_bucket""")

STATE_REVENUE_SQL = _with("""
SELECT CAST(row_number() OVER (ORDER BY sum(total_order_value) DESC, customer_state ASC NULLS LAST)
            AS INTEGER) AS rank,
       customer_state, CAST(sum(total_order_value) AS DOUBLE) AS state_revenue
FROM d GROUP BY customer_state
ORDER BY sum(total_order_value) DESC, customer_state ASC NULLS LAST LIMIT 10""")

LATEST_REVIEW_SQL = _with("SELECT order_id, review_score FROM lr")

DIM_PAYMENT_TYPE_SQL = _with("""
SELECT row_number() OVER (ORDER BY payment_type) AS payment_type_key, payment_type
FROM (SELECT DISTINCT payment_type FROM s_payments WHERE payment_type IS NOT NULL)""")

DIM_ORDER_STATUS_SQL = _with("""
SELECT row_number() OVER (ORDER BY order_status) AS status_key, order_status FROM st""")

CHECK_FOREIGN_KEYS_SQL = _with("""
SELECT 'raw_order_items.order_id' AS child, 'raw_orders.order_id' AS parent,
       count(*) AS orphan_rows, count(DISTINCT order_id) AS orphan_values
FROM s_order_items WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM s_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'raw_order_items.product_id', 'raw_products.product_id', count(*), count(DISTINCT product_id)
FROM s_order_items WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM s_products WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'raw_order_items.seller_id', 'raw_sellers.seller_id', count(*), count(DISTINCT seller_id)
FROM s_order_items WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM s_sellers WHERE seller_id IS NOT NULL)
UNION ALL
SELECT 'raw_orders.customer_id', 'raw_customers.customer_id', count(*), count(DISTINCT customer_id)
FROM s_orders WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM s_customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'raw_payments.order_id', 'raw_orders.order_id', count(*), count(DISTINCT order_id)
FROM s_payments WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM s_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'raw_reviews.order_id', 'raw_orders.order_id', count(*), count(DISTINCT order_id)
FROM s_reviews WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM s_orders WHERE order_id IS NOT NULL)""")

RFM_CTES = f"""
r AS (SELECT customer_unique_id, customer_city, customer_state,
             max(purchase_timestamp) AS last_purchase_date, count(DISTINCT order_id) AS frequency,
             sum(total_order_value) AS monetary, count(*) AS items,
             count(DISTINCT category_name_en) AS distinct_categories
      FROM d GROUP BY 1, 2, 3),
s AS (SELECT *, {days('last_purchase_date', "TIMESTAMP '2018-10-01 00:00:00'")} AS recency_days FROM r),
t AS (SELECT *,
        ntile(5) OVER (ORDER BY recency_days DESC NULLS FIRST, customer_unique_id ASC NULLS LAST,
                       customer_city ASC NULLS LAST, customer_state ASC NULLS LAST) AS r_score,
        ntile(5) OVER (ORDER BY frequency ASC NULLS LAST, customer_unique_id ASC NULLS LAST,
                       customer_city ASC NULLS LAST, customer_state ASC NULLS LAST) AS f_score,
        ntile(5) OVER (ORDER BY monetary ASC NULLS LAST, customer_unique_id ASC NULLS LAST,
                       customer_city ASC NULLS LAST, customer_state ASC NULLS LAST) AS m_score
      FROM s)"""

RFM_BODY = """
SELECT customer_unique_id, customer_city, customer_state, last_purchase_date, frequency,
       CAST(monetary AS DOUBLE) AS monetary, CAST(monetary AS DOUBLE) / items AS avg_order_value,
       distinct_categories, recency_days, CAST(r_score AS INTEGER) AS r_score,
       CAST(f_score AS INTEGER) AS f_score, CAST(m_score AS INTEGER) AS m_score,
       CAST(r_score * 100 + f_score * 10 + m_score AS INTEGER) AS rfm_score,
       CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
            WHEN r_score >= 4 AND f_score >= 3 THEN 'Loyal Customers'
            WHEN r_score >= 4 THEN 'New Customers'
            WHEN r_score = 3 AND f_score >= 3 THEN 'Potential Loyalists'
            WHEN r_score = 3 THEN 'Promising'
            WHEN r_score = 2 AND f_score >= 3 THEN 'At Risk'
            WHEN r_score = 2 THEN 'About to Sleep'
            WHEN r_score = 1 AND f_score >= 3 THEN 'Cannot Lose Them'
            ELSE 'Hibernating' END AS customer_segment
FROM t"""

RFM_SEGMENTATION_SQL = _with(f", {RFM_CTES} {RFM_BODY}")

CUSTOMER_LTV_SQL = _with(f""",
r AS (SELECT customer_unique_id, customer_state, count(DISTINCT order_id) AS total_orders,
             sum(total_order_value) AS rev, count(*) AS items,
             min(purchase_timestamp) AS first_purchase, max(purchase_timestamp) AS last_purchase
      FROM d GROUP BY 1, 2),
s AS (SELECT *, {days('first_purchase', 'last_purchase')} AS L FROM r)
SELECT customer_unique_id, customer_state, total_orders, CAST(rev AS DOUBLE) AS total_revenue,
       CAST(rev AS DOUBLE) / items AS avg_order_value, first_purchase, last_purchase,
       L AS customer_lifespan_days,
       CASE WHEN L > 0 THEN {rdiv('total_orders * 36525', '100 * L', 2)}
            ELSE CAST(total_orders AS DOUBLE) END AS purchase_frequency_annual,
       CASE WHEN L > 0 THEN {rdiv(cents('rev') + ' * total_orders * 36525 * 2', '10000 * items * L', 2)}
            ELSE {rdiv(cents('rev'), '100 * items', 2)} END AS estimated_clv_2yr,
       CAST(ntile(5) OVER (ORDER BY rev ASC NULLS LAST, customer_unique_id ASC NULLS LAST,
                           customer_state ASC NULLS LAST) AS INTEGER) AS clv_tier
FROM s""")

SEGMENTS_CTES = f""", {RFM_CTES}, rfm AS ({RFM_BODY}),
seg AS (SELECT *,
          CASE WHEN customer_segment IN ('Champions', 'Loyal Customers') THEN 'High Value'
               WHEN customer_segment IN ('Potential Loyalists', 'New Customers', 'Promising') THEN 'Growth'
               WHEN customer_segment IN ('At Risk', 'About to Sleep', 'Cannot Lose Them') THEN 'At Risk'
               ELSE 'Low Priority' END AS segment_group,
          CASE WHEN customer_segment IN ('Champions', 'Loyal Customers') THEN 'Reward & Retain'
               WHEN customer_segment = 'New Customers' THEN 'Onboarding Campaign'
               WHEN customer_segment = 'Potential Loyalists' THEN 'Upsell & Cross-sell'
               WHEN customer_segment IN ('At Risk', 'About to Sleep') THEN 'Win-back Campaign'
               WHEN customer_segment = 'Cannot Lose Them' THEN 'Urgent Retention'
               WHEN customer_segment = 'Hibernating' THEN 'Re-engagement Email'
               ELSE 'General Marketing' END AS recommended_action
        FROM rfm)
"""

CUSTOMER_SEGMENTS_SQL = _with(SEGMENTS_CTES + """
SELECT customer_unique_id, customer_city, customer_state, recency_days, frequency, monetary,
       avg_order_value, distinct_categories, r_score, f_score, m_score, rfm_score, customer_segment,
       segment_group, recommended_action FROM seg""")

SEGMENT_PROFILE_SQL = _with(SEGMENTS_CTES + f"""
SELECT segment_group, customer_segment, count(*) AS customers,
       {rdiv('sum(' + cents('monetary') + ')', '100 * count(monetary)', 2)} AS avg_monetary,
       {rdiv('sum(recency_days)', 'count(recency_days)', 0)} AS avg_recency_days,
       {rdiv('sum(frequency)', 'count(frequency)', 1)} AS avg_frequency
FROM seg GROUP BY 1, 2""")

SEGMENT_GROUP_SUMMARY_SQL = _with(SEGMENTS_CTES + f"""
SELECT segment_group, count(*) AS customers,
       {rdiv('100 * count(*)', 'sum(count(*)) OVER ()', 1)} AS customer_share_pct,
       {rdiv('sum(' + cents('monetary') + ')', '100', 0)} AS total_revenue,
       {rdiv('sum(' + cents('monetary') + ')', '100 * count(monetary)', 2)} AS avg_clv
FROM seg GROUP BY 1""")

RFM_POINTS_SQL = _with(SEGMENTS_CTES + """
SELECT customer_unique_id, customer_city, customer_state, recency_days, frequency, monetary,
       segment_group, rfm_score FROM seg WHERE monetary < 5000""")

SEGMENT_COUNTS_SQL = _with(SEGMENTS_CTES + """
SELECT count(*) FILTER (WHERE segment_group = 'High Value') AS high_value_count,
       count(*) FILTER (WHERE segment_group = 'At Risk') AS at_risk_count,
       count(*) FILTER (WHERE segment_group = 'Growth') AS growth_count,
       count(*) FILTER (WHERE segment_group = 'Low Priority') AS low_priority_count FROM seg""")

SEGMENT_DETAILS_SQL = _with(SEGMENTS_CTES + """
SELECT segment_group, customer_segment, recommended_action, count(*) AS customers,
       100.0 * count(*) / sum(count(*)) OVER () AS customer_share_pct,
       sum(monetary) AS total_monetary, avg(monetary) AS avg_monetary
FROM seg GROUP BY 1, 2, 3""")

ES_CTES = f", {MONTHLY_SQL}, es AS ({EXECUTIVE_SUMMARY_BODY})"

EXECUTIVE_MEASURES_SQL = _with(ES_CTES + """
SELECT sum(net_revenue) AS total_revenue, CAST(sum(total_orders) AS BIGINT) AS total_orders,
       CAST(sum(unique_customers) AS BIGINT) AS unique_customers,
       avg(avg_satisfaction_score) AS avg_review_score, avg(on_time_delivery_rate) AS otd_rate_overall,
       CASE WHEN coalesce(sum(total_orders), 0) = 0 THEN 0
            ELSE sum(net_revenue) / sum(total_orders) END AS avg_order_value FROM es""")

SLICED_MEASURES_SQL = _with(ES_CTES + """
SELECT year, sum(net_revenue) AS total_revenue, CAST(sum(total_orders) AS BIGINT) AS total_orders,
       CAST(sum(unique_customers) AS BIGINT) AS unique_customers,
       avg(avg_satisfaction_score) AS avg_review_score, avg(on_time_delivery_rate) AS otd_rate_overall,
       CASE WHEN coalesce(sum(total_orders), 0) = 0 THEN 0
            ELSE sum(net_revenue) / sum(total_orders) END AS avg_order_value
FROM es GROUP BY year""")

REVENUE_BY_QUARTER_SQL = _with(ES_CTES + """
SELECT year, quarter, sum(net_revenue) AS net_revenue FROM es GROUP BY 1, 2""")

ORDERS_VS_SATISFACTION_SQL = _with(ES_CTES + """
SELECT month, month_name, CAST(sum(total_orders) AS BIGINT) AS total_orders,
       avg(avg_satisfaction_score) AS avg_satisfaction_score FROM es GROUP BY 1, 2""")

MT_CTES = f", {MONTHLY_SQL}, mt AS ({MONTHLY_TRENDS_BODY})"

REVENUE_MOM_SQL = _with(MT_CTES + """
SELECT CASE WHEN coalesce(sum(prev_month_revenue), 0) = 0 THEN 0
            ELSE (sum(revenue) - sum(prev_month_revenue)) / sum(prev_month_revenue) END AS revenue_mom
FROM mt""")

YTD_REVENUE_SQL = _with(MT_CTES + "SELECT month, sum(ytd_revenue) AS ytd_revenue FROM mt GROUP BY 1")

BEST_MONTH_REVENUE_SQL = _with(MT_CTES + "SELECT max(revenue) AS best_month_revenue FROM mt")

REVENUE_VS_YTD_SQL = _with(MT_CTES + "SELECT month_date, revenue, ytd_revenue FROM mt")

LATEST_MOM_GROWTH_SQL = _with(f", {MONTHLY_SQL}, rt AS ({REVENUE_TRENDS_BODY})" + """
SELECT year, month, mom_growth_pct, mom_growth_pct >= 0 AS is_non_negative
FROM rt ORDER BY year DESC, month DESC LIMIT 1""")

GEO_CTES = f", {GEO_CTE}, gp AS ({GEO_PERFORMANCE_BODY})"

GEO_MEASURES_SQL = _with(GEO_CTES + """
SELECT avg(avg_delivery_days) AS avg_delivery_days, avg(late_delivery_pct) AS avg_late_delivery_pct,
       100 - avg(late_delivery_pct) AS otd_rate_geo FROM gp""")

STATE_PERFORMANCE_SQL = _with(GEO_CTES + """
SELECT state, sum(total_revenue) AS total_revenue, CAST(sum(total_orders) AS BIGINT) AS total_orders,
       avg(avg_delivery_days) AS avg_delivery_days, avg(late_delivery_pct) AS late_delivery_pct,
       avg(avg_review_score) AS avg_review_score FROM gp GROUP BY state""")

TOP_GEOGRAPHIES_SQL = _with(GEO_CTES + """
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, state ASC NULLS LAST,
              avg_latitude ASC NULLS LAST, avg_longitude ASC NULLS LAST) AS INTEGER) AS rank,
       state, avg_latitude, avg_longitude, total_orders, total_revenue, avg_delivery_days,
       late_delivery_pct, avg_review_score
FROM gp ORDER BY rank LIMIT 15""")

LATE_RATE_BANDS_SQL = _with(GEO_CTES + """
SELECT state, avg_latitude, avg_longitude, late_delivery_pct,
       CASE WHEN late_delivery_pct > 10 THEN 'high' WHEN late_delivery_pct > 5 THEN 'medium'
            ELSE 'low' END AS late_band FROM gp""")

QUARTER_YEAR_PIVOT_SQL = _with(f""",
q AS (SELECT year, quarter, {rdiv(cents('sum(total_order_value)'), '100', 0)} AS revenue
      FROM dd GROUP BY year, quarter)
SELECT quarter, max(revenue) FILTER (WHERE year = 2016) AS "2016",
       max(revenue) FILTER (WHERE year = 2017) AS "2017",
       max(revenue) FILTER (WHERE year = 2018) AS "2018"
FROM q WHERE year IN (2016, 2017, 2018) GROUP BY quarter""")

PARETO_CUTOFF_SQL = _with(f""",
c AS (SELECT category_name_en AS category, {rdiv(cents('sum(price)'), '100', 0)} AS revenue
      FROM d WHERE category_name_en IS NOT NULL GROUP BY 1),
w AS (SELECT sum(revenue) OVER (ORDER BY revenue DESC, category
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             sum(revenue) OVER () AS total FROM c)
SELECT count(*) FILTER (WHERE cum * 100 <= total * 80) AS categories_in_cut, count(*) AS total_categories,
       coalesce({rdiv('100 * count(*) FILTER (WHERE cum * 100 <= total * 80)', 'count(*)', 1)}, 0)
         AS share_pct FROM w""")

SELLER_SCORECARD_BODY = f"""
WITH g AS (SELECT seller_id, seller_city, seller_state, count(DISTINCT order_id) AS total_orders,
             count(DISTINCT customer_unique_id) AS unique_customers, sum(total_order_value) AS rev,
             count(*) AS items, {rdiv('sum(review_score)', 'count(review_score)', 2)} AS avg_review_score,
             count(*) FILTER (WHERE is_late_delivery) AS late_deliveries,
             {rdiv('sum(delivery_days_actual)', 'count(delivery_days_actual)', 1)} AS avg_delivery_days,
             count(DISTINCT category_name_en) AS categories_sold
      FROM d GROUP BY 1, 2, 3 HAVING count(DISTINCT order_id) >= 5),
t AS (SELECT *,
        ntile(5) OVER (ORDER BY rev ASC, seller_id ASC) AS revenue_score,
        ntile(5) OVER (ORDER BY avg_review_score ASC NULLS LAST, seller_id ASC) AS review_score_rank,
        ntile(5) OVER (ORDER BY 1 - late_deliveries / total_orders ASC, seller_id ASC) AS otd_score
      FROM g)
SELECT seller_id, seller_city, seller_state, total_orders, unique_customers,
       CAST(rev AS DOUBLE) AS total_revenue, CAST(rev AS DOUBLE) / items AS avg_order_value,
       avg_review_score, late_deliveries, avg_delivery_days, categories_sold,
       {rdiv('100 * (total_orders - late_deliveries)', 'total_orders', 2)} AS on_time_delivery_pct,
       CAST(revenue_score AS INTEGER) AS revenue_score,
       CAST(review_score_rank AS INTEGER) AS review_score_rank, CAST(otd_score AS INTEGER) AS otd_score,
       {rdiv('4 * revenue_score + 3 * review_score_rank + 3 * otd_score', '10', 2)} AS composite_score,
       CASE WHEN 4 * revenue_score + 3 * review_score_rank + 3 * otd_score >= 40 THEN 'Gold'
            WHEN 4 * revenue_score + 3 * review_score_rank + 3 * otd_score >= 30 THEN 'Silver'
            WHEN 4 * revenue_score + 3 * review_score_rank + 3 * otd_score >= 20 THEN 'Bronze'
            ELSE 'Needs Improvement' END AS seller_tier
FROM t"""

SELLER_SCORECARD_SQL = _with(f", sc AS ({SELLER_SCORECARD_BODY}) SELECT * FROM sc")

CATEGORY_PERFORMANCE_SQL = _with(f""",
q AS (SELECT category_name_en AS category, year(purchase_timestamp) AS y, quarter(purchase_timestamp) AS qn,
             sum(price) AS q_rev, count(DISTINCT order_id) AS q_orders,
             {rdiv('sum(review_score)', 'count(review_score)', 2)} AS q_review
      FROM d WHERE category_name_en IS NOT NULL GROUP BY 1, 2, 3),
c AS (SELECT category, sum(q_rev) AS rev, sum(q_orders) AS total_orders, avg(q_review) AS avg_review,
             coalesce(max(q_rev) FILTER (WHERE y = 2018 AND qn = 3), 0) AS recent,
             coalesce(max(q_rev) FILTER (WHERE y = 2018 AND qn = 2), 0) AS prev
      FROM q GROUP BY 1),
r AS (SELECT *, CASE WHEN prev > 0 THEN CAST(recent - prev AS DOUBLE) / CAST(prev AS DOUBLE) END AS growth,
             sum(rev) OVER () AS grand FROM c),
k AS (SELECT *, ntile(2) OVER (ORDER BY rev ASC, category ASC) AS revenue_rank,
             ntile(2) OVER (ORDER BY coalesce(growth, 0) ASC, category ASC) AS growth_rank FROM r)
SELECT category, CAST(rev AS DOUBLE) AS total_revenue, CAST(total_orders AS BIGINT) AS total_orders,
       avg_review AS avg_review_score, CAST(recent AS DOUBLE) AS recent_quarter_rev,
       CAST(prev AS DOUBLE) AS prev_quarter_rev,
       {rdiv('100 * ' + cents('rev'), cents('grand'), 2)} AS market_share_pct,
       CASE WHEN prev > 0 THEN {rdiv('100 * (' + cents('recent') + ' - ' + cents('prev') + ')', cents('prev'), 2)} END
         AS growth_rate_pct,
       CAST(revenue_rank AS INTEGER) AS revenue_rank, CAST(growth_rank AS INTEGER) AS growth_rank,
       CASE WHEN revenue_rank = 2 AND growth_rank = 2 THEN 'Star'
            WHEN revenue_rank = 2 THEN 'Cash Cow'
            WHEN growth_rank = 2 THEN 'Question Mark' ELSE 'Dog' END AS bcg_classification
FROM k""")

DIM_DATE_SQL = """
SELECT CAST(strftime(x, '%Y%m%d') AS INTEGER) AS date_key, CAST(x AS DATE) AS full_date,
       CAST(year(x) AS INTEGER) AS year, CAST(quarter(x) AS INTEGER) AS quarter,
       CAST(month(x) AS INTEGER) AS month, strftime(x, '%B') AS month_name,
       CAST(day(x) AS INTEGER) AS day_of_month, CAST(isodow(x) AS INTEGER) AS day_of_week,
       strftime(x, '%A') AS day_name, CAST((dayofyear(x) + 7 - isodow(x)) // 7 AS INTEGER) AS week_of_year,
       isodow(x) >= 6 AS is_weekend, CAST(year(x - INTERVAL 3 MONTH) AS INTEGER) AS fiscal_year,
       CAST(quarter(x - INTERVAL 3 MONTH) AS INTEGER) AS fiscal_quarter
FROM (SELECT unnest(range(DATE '2016-01-01', DATE '2020-01-01', INTERVAL 1 DAY)) AS x)"""

DELIVERY_MEASURES_SQL = _with(f"""
SELECT order_id, order_status, pt AS purchase_timestamp, dt AS delivered_timestamp,
       et AS estimated_delivery_date, {_key('pt')} AS purchase_date_key, {_key('dt')} AS delivery_date_key,
       {_key('et')} AS estimated_delivery_date_key, {days('pt', 'dt')} AS delivery_days_actual,
       {days('pt', 'et')} AS delivery_days_estimated, {days('et', 'dt')} AS delivery_delay_days,
       dt > et AS is_late_delivery FROM lc""")


def _sanitized_reviews() -> str:
    cols = []
    for part in RAW_SCHEMAS["raw_reviews"].split(", "):
        name, typ = part.split(" ", 1)
        cols.append(f"translate(nullif({name}, ''), chr(9) || chr(13) || chr(10), '   ') AS {name}"
                    if typ == "string" else name)
    return "SELECT " + ", ".join(cols) + " FROM raw_reviews"


SANITIZE_CELLS_SQL = _sanitized_reviews()


def _null_profile() -> str:
    parts = []
    for table, ddl in RAW_SCHEMAS.items():
        for part in ddl.split(", "):
            name = part.split(" ", 1)[0]
            parts.append(f"SELECT '{table}' AS table_name, '{name}' AS column_name, "
                         f"count(*) - count({name}) AS null_count, count(*) AS row_count "
                         f"FROM s_{table[4:]}")
    return "\nUNION ALL\n".join(parts)


NULL_PROFILE_SQL = _with(_null_profile())


def _stage_profile() -> str:
    parts = []
    for table, ddl in RAW_SCHEMAS.items():
        names = [p.split(" ", 1)[0] for p in ddl.split(", ")]
        nulls = " + ".join(f"(count(*) - count({n}))" for n in names)
        parts.append(
            f"SELECT '{table}' AS table_name, count(*) AS row_count, {len(names)} AS column_count, "
            f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM s_{table[4:]})) AS duplicate_rows, "
            f"coalesce({rdiv('100 * (' + nulls + ')', f'count(*) * {len(names)}', 2)}, 0) AS null_pct, "
            f"'PASS' AS status FROM s_{table[4:]}")
    return "\nUNION ALL\n".join(parts)


STAGE_RAW_SOURCES_SQL = _with(_stage_profile())


def _table_profile() -> str:
    required = {"raw_orders": ["order_id", "customer_id", "order_status", "order_purchase_timestamp"],
                "raw_order_items": ["order_id", "product_id", "seller_id", "price"]}
    parts = []
    for table, ddl in RAW_SCHEMAS.items():
        names = [p.split(" ", 1)[0] for p in ddl.split(", ")]
        missing = [c for c in required.get(table, names[:1]) if c not in names]
        nulls = " + ".join(f"(count(*) - count({n}))" for n in names)
        listed = "[" + ", ".join(f"'{m}'" for m in missing) + "]::VARCHAR[]"
        parts.append(
            f"SELECT '{table}' AS table_name, count(*) AS row_count, {len(names)} AS column_count, "
            f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM s_{table[4:]})) AS duplicate_rows, "
            f"coalesce({rdiv('100 * (' + nulls + ')', f'count(*) * {len(names)}', 2)}, 0) AS null_pct, "
            f"'{'FAIL' if missing else 'PASS'}' AS status, {listed} AS missing_columns FROM s_{table[4:]}")
    return "\nUNION ALL\n".join(parts)


TABLE_PROFILE_SQL = _with(_table_profile())


def _check_constraints() -> str:
    unique = {"raw_orders": ["order_id"], "raw_customers": ["customer_id"],
              "raw_products": ["product_id"], "raw_sellers": ["seller_id"],
              "raw_order_items": ["order_id", "order_item_id"],
              "raw_payments": ["order_id", "payment_sequential"]}
    not_null = {"raw_orders": ["order_id"],
                "raw_order_items": ["order_id", "order_item_id", "price", "freight_value"],
                "raw_customers": ["customer_id", "customer_unique_id"], "raw_products": ["product_id"],
                "raw_sellers": ["seller_id"],
                "raw_payments": ["order_id", "payment_sequential", "payment_installments", "payment_value"]}

    def limit(name: str):
        if name.endswith("_id"):
            return 50
        if name.endswith("zip_code_prefix"):
            return 10
        if name.endswith("_city") or name == "product_category_name":
            return 100
        if name.endswith("_state"):
            return 5
        if name in ("order_status", "payment_type"):
            return 30
        return None

    parts = []
    for table, keys in unique.items():
        src = f"s_{table[4:]}"
        cond = " AND ".join(f"{k} IS NOT NULL" for k in keys)
        parts.append(f"SELECT 'unique' AS rule, '{table}' AS table_name, '{','.join(keys)}' AS columns, "
                     f"(SELECT count(*) FROM {src} WHERE {cond}) - (SELECT count(*) FROM "
                     f"(SELECT DISTINCT {', '.join(keys)} FROM {src} WHERE {cond})) AS violations")
        for c in not_null[table]:
            parts.append(f"SELECT 'not_null', '{table}', '{c}', count(*) - count({c}) FROM {src}")
        for part in RAW_SCHEMAS[table].split(", "):
            name, typ = part.split(" ", 1)
            n = limit(name) if typ == "string" else None
            if n is not None:
                parts.append(f"SELECT 'max_length', '{table}', '{name}', "
                             f"count(*) FILTER (WHERE length({name}) > {n}) FROM {src}")
    return "\nUNION ALL\n".join(parts)


CHECK_CONSTRAINTS_SQL = _with(_check_constraints())


def _drill(path: str, levels: list[str]) -> str:
    n = len(levels)
    names = [f"l{i + 1}" for i in range(n)]
    rolled = ", ".join(names)
    depth = f"({n} - bit_count(grouping({rolled})))"
    cols = []
    for i in range(4):
        if i < n:
            cols.append(f"CASE WHEN {depth} > {i} THEN CAST({names[i]} AS VARCHAR) END AS level{i + 1}")
        else:
            cols.append(f"CAST(NULL AS VARCHAR) AS level{i + 1}")
    select = ", ".join(f"{lv} AS {nm}" for lv, nm in zip(levels, names))
    return (f"SELECT '{path}' AS path, CAST({depth} AS INTEGER) AS depth, {', '.join(cols)}, "
            f"CAST(sum(total_order_value) AS DOUBLE) AS total_value, count(DISTINCT order_id) AS orders, "
            f"count(DISTINCT customer_unique_id) AS people "
            f"FROM (SELECT {select}, order_id, customer_unique_id, total_order_value FROM x) "
            f"GROUP BY ROLLUP ({rolled})")


DRILL_DOWN_SQL = _with(SEGMENTS_CTES + f""", sc AS ({SELLER_SCORECARD_BODY}),
x AS (SELECT d.*, seg.customer_segment, sc.seller_tier FROM d
      LEFT JOIN seg ON d.customer_unique_id IS NOT DISTINCT FROM seg.customer_unique_id
                   AND d.customer_city IS NOT DISTINCT FROM seg.customer_city
                   AND d.customer_state IS NOT DISTINCT FROM seg.customer_state
      LEFT JOIN sc ON d.seller_id = sc.seller_id)
""" + "\nUNION ALL\n".join([
    _drill("date", ["year(purchase_timestamp)", "quarter(purchase_timestamp)", "month(purchase_timestamp)",
                    "day(purchase_timestamp)"]),
    _drill("geo", ["customer_state", "customer_city", "customer_zip_code"]),
    _drill("product", ["category_name_en", "product_id"]),
    _drill("segment", ["customer_segment", "customer_unique_id"]),
    _drill("seller", ["seller_tier", "seller_id"]),
]))


FACT_DATE_KEYS_SQL = f"""
fk AS (SELECT i.order_id, {_key('lc.pt')} AS k1, {_key('lc.dt')} AS k2, {_key('lc.et')} AS k3
       FROM s_order_items i JOIN lc ON i.order_id = lc.order_id JOIN dc ON lc.customer_id = dc.customer_id
       JOIN dp ON i.product_id = dp.product_id JOIN ds ON i.seller_id = ds.seller_id
       JOIN st ON lc.order_status = st.order_status)
"""


def _outside(col: str) -> str:
    return f"count(*) FILTER (WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT date_key FROM cal))"


WAREHOUSE_COUNTS_CTES = f""", {GEO_CTE}, {FACT_DATE_KEYS_SQL},
counts AS (
  SELECT 'dim_date' AS table_name, (SELECT count(*) FROM cal) AS row_count, 0 AS orphan_keys
  UNION ALL SELECT 'dim_customer', (SELECT count(*) FROM dc), 0
  UNION ALL SELECT 'dim_product', (SELECT count(*) FROM s_products), 0
  UNION ALL SELECT 'dim_seller', (SELECT count(*) FROM s_sellers), 0
  UNION ALL SELECT 'dim_geography', (SELECT count(*) FROM geo), 0
  UNION ALL SELECT 'dim_payment_type',
                   (SELECT count(DISTINCT payment_type) FROM s_payments WHERE payment_type IS NOT NULL), 0
  UNION ALL SELECT 'dim_order_status', (SELECT count(*) FROM st), 0
  UNION ALL SELECT 'fact_orders', (SELECT count(*) FROM fk),
                   (SELECT {_outside('k1')} + {_outside('k2')} + {_outside('k3')} FROM fk)
  UNION ALL SELECT 'fact_payments', (SELECT count(*) FROM pay),
                   (SELECT {_outside('purchase_date_key')} FROM pay))
"""

BUILD_WAREHOUSE_SQL = _with(WAREHOUSE_COUNTS_CTES + """
SELECT table_name, CAST(row_count AS BIGINT) AS row_count, CAST(orphan_keys AS BIGINT) AS orphan_keys
FROM counts""")

LOAD_SUMMARY_SQL = _with(WAREHOUSE_COUNTS_CTES + """
SELECT table_name, CAST(row_count AS BIGINT) AS row_count FROM counts""")

CURRENT_ORDERS_CTE = """
co AS (SELECT * EXCLUDE (rn) FROM (
         SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
           greatest(order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
                    order_delivered_customer_date) DESC NULLS LAST,
           (order_purchase_timestamp IS NOT NULL)::INT + (order_approved_at IS NOT NULL)::INT
             + (order_delivered_carrier_date IS NOT NULL)::INT
             + (order_delivered_customer_date IS NOT NULL)::INT DESC,
           order_status DESC NULLS LAST, customer_id DESC NULLS LAST,
           order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST,
           order_delivered_carrier_date DESC NULLS LAST, order_delivered_customer_date DESC NULLS LAST,
           order_estimated_delivery_date DESC NULLS LAST) AS rn
         FROM s_orders WHERE order_id IS NOT NULL) WHERE rn = 1)
"""

ORDERS_STREAM_UPSERT_SQL = _with(", " + CURRENT_ORDERS_CTE + "SELECT * FROM co")

REVIEW_STREAM_LATEST_SQL = LATEST_REVIEW_SQL

DAILY_SALES_STREAM_SQL = _with(", " + CURRENT_ORDERS_CTE + f""",
it AS (SELECT DISTINCT order_id, order_item_id, price, freight_value FROM s_order_items
       WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL)
SELECT CAST({_ts('co.order_purchase_timestamp')} AS DATE) AS purchase_date,
       count(DISTINCT it.order_id) AS orders, count(*) AS items,
       CAST(sum(it.price + it.freight_value) AS DECIMAL(22,2)) AS revenue
FROM it JOIN co ON it.order_id = co.order_id WHERE co.order_status = 'delivered'
GROUP BY 1""")


PAYMENT_RECONCILIATION_SQL = _with(", " + CURRENT_ORDERS_CTE + """,
i AS (SELECT order_id, sum(v) AS v FROM (SELECT DISTINCT order_id, order_item_id, price + freight_value AS v
      FROM s_order_items) GROUP BY 1),
p AS (SELECT order_id, sum(v) AS v FROM (SELECT DISTINCT order_id, payment_sequential, payment_value AS v
      FROM s_payments) GROUP BY 1),
t AS (SELECT coalesce(i.order_id, p.order_id) AS order_id, i.v AS iv, p.v AS pv,
             coalesce(p.v, 0) - coalesce(i.v, 0) AS d
      FROM i FULL JOIN p ON i.order_id = p.order_id)
SELECT t.order_id, co.order_status, coalesce(iv, 0) AS items_total, coalesce(pv, 0) AS payments_total, d AS difference,
       CASE WHEN iv IS NULL THEN 'no items' WHEN pv IS NULL THEN 'no payment' WHEN d = 0 THEN 'balanced'
            WHEN d < 0 THEN 'underpaid' ELSE 'overpaid' END AS result
FROM t LEFT JOIN co ON t.order_id = co.order_id WHERE t.order_id IS NOT NULL""")

CUSTOMER_ADDRESS_HISTORY_SQL = _with(", " + CURRENT_ORDERS_CTE + f""",
a AS (SELECT customer_unique_id AS person, {_ts('order_purchase_timestamp')} AS since, order_id,
             customer_zip_code_prefix AS zip, lower(trim(customer_city)) AS city, upper(trim(customer_state)) AS state
      FROM s_customers c JOIN co ON c.customer_id = co.customer_id
      WHERE order_purchase_timestamp IS NOT NULL AND customer_zip_code_prefix IS NOT NULL),
one AS (SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY person, since ORDER BY order_id DESC, zip DESC,
          city DESC NULLS LAST, state DESC NULLS LAST) = 1),
moves AS (SELECT * FROM one QUALIFY zip IS DISTINCT FROM lag(zip) OVER (PARTITION BY person ORDER BY since))
SELECT person AS customer_unique_id, zip AS customer_zip_code, city AS customer_city, state AS customer_state,
       since AS valid_from, lead(since) OVER w AS valid_to, lead(since) OVER w IS NULL AS is_current
FROM moves WINDOW w AS (PARTITION BY person ORDER BY since)""")


REVENUE_TRENDS_CALENDAR_SQL = _with(f""", {MONTHLY_SQL},
mi AS (SELECT *, year * 12 + month - 1 AS idx FROM m),
g AS (SELECT a.*, b.value_sum AS prev, c.value_sum AS prev12,
             sum(a.value_sum) OVER (PARTITION BY a.year ORDER BY a.month
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd
      FROM mi a LEFT JOIN mi b ON b.idx = a.idx - 1 LEFT JOIN mi c ON c.idx = a.idx - 12)
SELECT year, quarter, month, month_name, orders AS total_orders, people AS unique_customers,
       CAST(price_sum AS DOUBLE) AS gross_revenue, CAST(ship_sum AS DOUBLE) AS total_shipping_cost,
       CAST(value_sum AS DOUBLE) AS total_revenue,
       {rdiv(cents('value_sum'), '100 * items', 2)} AS avg_order_value,
       {rdiv('rev_sum', 'rev_n', 2)} AS avg_review_score,
       CAST(prev AS DOUBLE) AS prev_month_revenue,
       {rdiv('100 * (' + cents('value_sum') + ' - ' + cents('prev') + ')', cents('prev'), 2)} AS mom_growth_pct,
       CAST(prev12 AS DOUBLE) AS same_month_prev_year_revenue,
       {rdiv('100 * (' + cents('value_sum') + ' - ' + cents('prev12') + ')', cents('prev12'), 2)} AS yoy_growth_pct,
       CAST(ytd AS DOUBLE) AS ytd_revenue
FROM g""")

SALES_OVERVIEW_ROWS_SQL = f"""
WITH o AS ({SALES_OVERVIEW_SQL})
SELECT metric, CAST(value AS DOUBLE) AS value FROM (
  UNPIVOT (SELECT CAST(total_orders AS DOUBLE) AS total_orders, CAST(total_customers AS DOUBLE) AS total_customers,
                  gross_revenue, avg_order_value, avg_review_score, avg_delivery_days,
                  CAST(late_deliveries AS DOUBLE) AS late_deliveries FROM o)
  ON COLUMNS(*) INTO NAME metric VALUE value)"""


SEGMENT_SLICED_MEASURES_SQL = _with(SEGMENTS_CTES + f""",
ddg AS (SELECT dd.*, seg.segment_group FROM dd JOIN seg
          ON dd.customer_unique_id IS NOT DISTINCT FROM seg.customer_unique_id
         AND dd.customer_city IS NOT DISTINCT FROM seg.customer_city
         AND dd.customer_state IS NOT DISTINCT FROM seg.customer_state),
mg AS (SELECT segment_group, year, month, count(DISTINCT order_id) AS orders,
              count(DISTINCT customer_unique_id) AS people, sum(total_order_value) AS value_sum,
              sum(review_score) AS rev_sum, count(review_score) AS rev_n,
              count(*) FILTER (WHERE is_late_delivery) AS late, count(delivered_timestamp) AS arrived
       FROM ddg GROUP BY ALL),
esg AS (SELECT segment_group, year, orders, people, value_sum,
               {rdiv('rev_sum', 'rev_n', 2)} AS sat, {rdiv('100 * (arrived - late)', 'arrived', 2)} AS otd
        FROM mg)
SELECT segment_group, year, CAST(sum(value_sum) AS DOUBLE) AS total_revenue,
       CAST(sum(orders) AS BIGINT) AS total_orders, CAST(sum(people) AS BIGINT) AS unique_customers,
       avg(sat) AS avg_review_score, avg(otd) AS otd_rate_overall,
       CASE WHEN coalesce(sum(orders), 0) = 0 THEN 0
            ELSE CAST(sum(value_sum) AS DOUBLE) / sum(orders) END AS avg_order_value
FROM esg GROUP BY segment_group, year""")


# Every change of every seller is counted anew over all of the seller's orders.
SELLER_OPEN_ORDERS_SQL = _with(", " + CURRENT_ORDERS_CTE + f""",
sp AS (SELECT DISTINCT seller_id, order_id, {_ts('order_purchase_timestamp')} AS b, coalesce(
              {_ts('order_delivered_carrier_date')}, {_ts('order_delivered_customer_date')}) AS e, order_status
       FROM s_order_items JOIN co USING (order_id) WHERE seller_id IS NOT NULL),
ok AS (SELECT * FROM sp WHERE b IS NOT NULL AND (e IS NULL OR e > b)
         AND (order_status IS NULL OR order_status NOT IN ('canceled', 'unavailable'))
         AND NOT (e IS NULL AND order_status IS NOT DISTINCT FROM 'delivered')),
ti AS (SELECT seller_id, b AS t FROM ok UNION SELECT seller_id, e FROM ok WHERE e IS NOT NULL),
ct AS (SELECT ti.seller_id, t, count(*) FILTER (WHERE b <= t AND (e > t OR e IS NULL)) AS n
       FROM ti JOIN ok USING (seller_id) GROUP BY 1, 2),
ch AS (SELECT * FROM ct QUALIFY n IS DISTINCT FROM lag(n) OVER (PARTITION BY seller_id ORDER BY t))
SELECT seller_id, t AS valid_from, lead(t) OVER (PARTITION BY seller_id ORDER BY t) AS valid_to,
       n AS open_orders, max(n) OVER (PARTITION BY seller_id) AS peak_open_orders FROM ch""")

REPEAT_PURCHASE_SURVIVAL_SQL = _with(""",
o AS (SELECT customer_unique_id AS person, order_id, min(purchase_timestamp) AS t FROM d
      WHERE purchase_timestamp < TIMESTAMP '2018-10-01' GROUP BY 1, 2),
p AS (SELECT list_sort(list(t)) AS ts FROM o GROUP BY person),
w AS (SELECT len(ts) > 1 AS back, floor((epoch(CASE WHEN len(ts) > 1 THEN ts[2] ELSE TIMESTAMP '2018-10-01' END)
             - epoch(ts[1])) / 86400)::INT AS days FROM p),
r AS (SELECT days, count(*) AS returned FROM w WHERE back GROUP BY 1),
n AS (SELECT r.days, r.returned, count(*) AS at_risk FROM r JOIN w ON w.days >= r.days GROUP BY 1, 2)
SELECT days, at_risk, returned, 100 * (1 - product(1 - returned / at_risk) OVER (ORDER BY days)) AS return_pct FROM n""")

PRODUCT_RETURN_RISK_SQL = _with(""",
r AS (SELECT DISTINCT product_id, category_name_en AS category, order_id, review_score <= 2 AS low FROM d
      WHERE review_score IS NOT NULL),
c AS (SELECT *, avg(low::INT) OVER (PARTITION BY category) AS category_low_share FROM r),
g AS (SELECT product_id, category, category_low_share, count(*) AS reviews, count(*) FILTER (WHERE low) AS low_reviews
      FROM c GROUP BY 1, 2, 3)
SELECT *, low_reviews / reviews AS low_share, (low_reviews + 10 * category_low_share) / (reviews + 10) AS adjusted_low_share,
       CASE WHEN category_low_share > 0 THEN adjusted_low_share / category_low_share END AS risk_ratio FROM g""")

# Every zip is compared with every offer.
NEAREST_SELLERS_SQL = _with(f""", {GEO_CTE},
pt AS (SELECT zip, radians(lat::DOUBLE) AS lat, radians(lng::DOUBLE) AS lng FROM geo WHERE lat IS NOT NULL AND lng IS NOT NULL),
s AS (SELECT DISTINCT category_name_en AS category, d.seller_id, lat, lng FROM d
      JOIN s_sellers ON s_sellers.seller_id = d.seller_id JOIN pt ON zip = seller_zip_code_prefix
      WHERE category_name_en IS NOT NULL),
z AS (SELECT DISTINCT customer_zip_code, lat, lng FROM dc JOIN pt ON zip = customer_zip_code),
a AS (SELECT customer_zip_code, category, seller_id, round(2 * 6371 * asin(least(1, sqrt(
        sin((s.lat - z.lat) / 2) ** 2 + cos(s.lat) * cos(z.lat) * sin((s.lng - z.lng) / 2) ** 2))), 3) AS distance_km
      FROM z CROSS JOIN s)
SELECT *, row_number() OVER (PARTITION BY customer_zip_code, category ORDER BY distance_km, seller_id) AS rank_position
FROM a QUALIFY rank_position <= 5""")

EVENT_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
n AS (SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) <= INTERVAL 30 MINUTE AS same FROM e),
g AS (SELECT *, count(*) FILTER (WHERE same IS NOT TRUE) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM n)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM g GROUP BY user_id, visit"""

ORACLE_SQL: dict[str, str] = {
    "executive_summary": EXECUTIVE_SUMMARY_SQL,
    "monthly_trends": MONTHLY_TRENDS_SQL,
    "revenue_trends": REVENUE_TRENDS_SQL,
    "sales_overview": SALES_OVERVIEW_SQL,
    "yearly_sales": YEARLY_SALES_SQL,
    "monthly_sales": MONTHLY_SALES_SQL,
    "quarterly_sales": QUARTERLY_SALES_SQL,
    "headline_kpis": HEADLINE_KPIS_SQL,
    "geo_performance": GEO_PERFORMANCE_SQL,
    "logistics_performance": LOGISTICS_PERFORMANCE_SQL,
    "cohort_retention": COHORT_RETENTION_SQL,
    "market_basket": MARKET_BASKET_SQL,
    "pareto_analysis": PARETO_ANALYSIS_SQL,
    "payment_analysis": PAYMENT_ANALYSIS_SQL,
    "payment_mix": PAYMENT_MIX_SQL,
    "installment_distribution": INSTALLMENT_DISTRIBUTION_SQL,
    "top_categories": TOP_CATEGORIES_SQL,
    "pareto_curve": PARETO_CURVE_SQL,
    "delivery_speed_reviews": DELIVERY_SPEED_REVIEWS_SQL,
    "state_revenue": STATE_REVENUE_SQL,
    "latest_review": LATEST_REVIEW_SQL,
    "dim_payment_type": DIM_PAYMENT_TYPE_SQL,
    "dim_order_status": DIM_ORDER_STATUS_SQL,
    "check_foreign_keys": CHECK_FOREIGN_KEYS_SQL,
    "rfm_segmentation": RFM_SEGMENTATION_SQL,
    "customer_ltv": CUSTOMER_LTV_SQL,
    "customer_segments": CUSTOMER_SEGMENTS_SQL,
    "segment_profile": SEGMENT_PROFILE_SQL,
    "segment_group_summary": SEGMENT_GROUP_SUMMARY_SQL,
    "rfm_points": RFM_POINTS_SQL,
    "segment_counts": SEGMENT_COUNTS_SQL,
    "segment_details": SEGMENT_DETAILS_SQL,
    "executive_measures": EXECUTIVE_MEASURES_SQL,
    "sliced_measures": SLICED_MEASURES_SQL,
    "revenue_by_quarter": REVENUE_BY_QUARTER_SQL,
    "orders_vs_satisfaction": ORDERS_VS_SATISFACTION_SQL,
    "revenue_mom": REVENUE_MOM_SQL,
    "ytd_revenue": YTD_REVENUE_SQL,
    "best_month_revenue": BEST_MONTH_REVENUE_SQL,
    "revenue_vs_ytd": REVENUE_VS_YTD_SQL,
    "latest_mom_growth": LATEST_MOM_GROWTH_SQL,
    "geo_measures": GEO_MEASURES_SQL,
    "state_performance": STATE_PERFORMANCE_SQL,
    "top_geographies": TOP_GEOGRAPHIES_SQL,
    "late_rate_bands": LATE_RATE_BANDS_SQL,
    "quarter_year_pivot": QUARTER_YEAR_PIVOT_SQL,
    "pareto_cutoff": PARETO_CUTOFF_SQL,
    "seller_scorecard": SELLER_SCORECARD_SQL,
    "category_performance": CATEGORY_PERFORMANCE_SQL,
    "dim_date": DIM_DATE_SQL,
    "delivery_measures": DELIVERY_MEASURES_SQL,
    "sanitize_cells": SANITIZE_CELLS_SQL,
    "null_profile": NULL_PROFILE_SQL,
    "stage_raw_sources": STAGE_RAW_SOURCES_SQL,
    "table_profile": TABLE_PROFILE_SQL,
    "check_constraints": CHECK_CONSTRAINTS_SQL,
    "drill_down": DRILL_DOWN_SQL,
    "build_warehouse": BUILD_WAREHOUSE_SQL,
    "load_summary": LOAD_SUMMARY_SQL,
    "orders_stream_upsert": ORDERS_STREAM_UPSERT_SQL,
    "review_stream_latest": REVIEW_STREAM_LATEST_SQL,
    "daily_sales_stream": DAILY_SALES_STREAM_SQL,
    "payment_reconciliation": PAYMENT_RECONCILIATION_SQL,
    "customer_address_history": CUSTOMER_ADDRESS_HISTORY_SQL,
    "revenue_trends_calendar": REVENUE_TRENDS_CALENDAR_SQL,
    "sales_overview_rows": SALES_OVERVIEW_ROWS_SQL,
    "segment_sliced_measures": SEGMENT_SLICED_MEASURES_SQL,
    "seller_open_orders": SELLER_OPEN_ORDERS_SQL,
    "repeat_purchase_survival": REPEAT_PURCHASE_SURVIVAL_SQL,
    "product_return_risk": PRODUCT_RETURN_RISK_SQL,
    "nearest_sellers": NEAREST_SELLERS_SQL,
    "event_sessions_stream": EVENT_SESSIONS_SQL,
}
