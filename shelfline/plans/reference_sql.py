"""Reference SQL (DuckDB dialect) stating what each sales query returns.

The tests run these over the same Parquet tables, registered as views named `sales_feed`,
`feed_drops` and `check_specs`, and compare the results with the Spark jobs. They are
specifications, written for clarity rather than speed, and are not used by the jobs.

Dialect notes: DuckDB numbers weekdays from 0 (Sunday), returns HUGEINT from sum(BIGINT) and has
no try_divide, hence `dayofweek(d) + 1`, the BIGINT casts and `nullif(b, 0)`.
"""

from __future__ import annotations


def with_ctes(*ctes: str) -> str:
    """Join CTE definitions into one WITH clause."""
    return "WITH " + ",\n".join(ctes) + "\n"


ENRICHED = """
enriched AS (
  SELECT
    sale_date, sku, brand, segment, category, channel, region, pack_type, price_unit,
    promotion_flag, delivery_days, stock_available, delivered_qty, units_sold,
    CAST(units_sold AS DOUBLE) * CAST(price_unit AS DOUBLE) AS revenue,
    CAST(year(sale_date) AS INTEGER) AS year,
    CAST(month(sale_date) AS INTEGER) AS month,
    CAST(dayofweek(sale_date) + 1 AS INTEGER) AS day_of_week,
    CAST(weekofyear(sale_date) AS INTEGER) AS week_of_year,
    CAST(quarter(sale_date) AS INTEGER) AS quarter,
    dayofweek(sale_date) IN (0, 6) AS is_weekend
  FROM (
    SELECT
      CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS sale_date,
      * EXCLUDE (date, promotion_flag),
      CAST(promotion_flag AS BOOLEAN) AS promotion_flag
    FROM sales_feed
  )
)"""

STAGED = """
staged AS (
  SELECT
    md5(concat_ws('-',
      coalesce(CAST(sale_date AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
      coalesce(sku, '_dbt_utils_surrogate_key_null_'),
      coalesce(channel, '_dbt_utils_surrogate_key_null_'),
      coalesce(region, '_dbt_utils_surrogate_key_null_'))) AS sale_id,
    sale_date, sku, brand, segment, category, channel AS sales_channel, region, pack_type,
    CAST(price_unit AS DOUBLE) AS price, CAST(units_sold AS BIGINT) AS sales_quantity,
    CAST(stock_available AS BIGINT) AS stock_level, CAST(delivery_days AS BIGINT) AS delivery_lag,
    CAST(delivered_qty AS BIGINT) AS delivered_qty,
    coalesce(promotion_flag, false) AS has_promotion, revenue,
    CAST(year AS BIGINT) AS year, CAST(month AS BIGINT) AS month, CAST(quarter AS BIGINT) AS quarter,
    CAST(day_of_week AS BIGINT) AS day_of_week, CAST(week_of_year AS BIGINT) AS week_of_year, is_weekend
  FROM enriched
  WHERE sale_date IS NOT NULL
)"""

DAILY = """
daily AS (
  SELECT sale_date, sales_channel, region, category,
    count(*) AS txn_count,
    CAST(sum(sales_quantity) AS BIGINT) AS total_qty,
    sum(revenue) AS total_revenue,
    avg(price) AS avg_price,
    avg(delivery_lag) AS avg_delivery_lag,
    count(*) FILTER (WHERE has_promotion) AS promo_txns,
    sum(CASE WHEN has_promotion THEN revenue ELSE 0 END) AS promo_revenue
  FROM staged
  GROUP BY sale_date, sales_channel, region, category
)"""

SUMMARY = """
summary AS (
  SELECT sale_date, sales_channel, region,
    CAST(sum(total_qty) AS BIGINT) AS total_quantity_sold,
    sum(total_revenue) AS total_revenue,
    CAST(sum(txn_count) AS BIGINT) AS total_transactions,
    CAST(sum(promo_txns) AS BIGINT) AS promo_transactions,
    sum(promo_revenue) AS promo_revenue,
    avg(avg_price) AS avg_unit_price,
    avg(avg_delivery_lag) AS avg_delivery_lag
  FROM daily
  GROUP BY sale_date, sales_channel, region
)"""

EFFECTIVENESS = """
effectiveness AS (
  SELECT category, brand, sales_channel, has_promotion, year, month,
    count(*) AS num_days,
    CAST(sum(sales_quantity) AS BIGINT) AS total_qty,
    avg(sales_quantity) AS avg_daily_qty,
    sum(revenue) AS total_revenue,
    avg(revenue) AS avg_daily_revenue,
    avg(price) AS avg_price
  FROM staged
  GROUP BY category, brand, sales_channel, has_promotion, year, month
)"""

IMPACT = """
impact AS (
  SELECT *,
    make_date(CAST(year AS INTEGER), CAST(month AS INTEGER), 1) AS report_month,
    (avg_qty_with_promo - avg_qty_without_promo) / nullif(avg_qty_without_promo, 0) AS quantity_lift_pct,
    (avg_rev_with_promo - avg_rev_without_promo) / nullif(avg_rev_without_promo, 0) AS revenue_lift_pct
  FROM (
    SELECT category, brand, sales_channel, year, month,
      avg(CASE WHEN has_promotion THEN avg_daily_qty END) AS avg_qty_with_promo,
      avg(CASE WHEN NOT has_promotion THEN avg_daily_qty END) AS avg_qty_without_promo,
      avg(CASE WHEN has_promotion THEN avg_daily_revenue END) AS avg_rev_with_promo,
      avg(CASE WHEN NOT has_promotion THEN avg_daily_revenue END) AS avg_rev_without_promo
    FROM effectiveness
    GROUP BY category, brand, sales_channel, year, month
  )
)"""

SALES_ENRICHMENT = with_ctes(ENRICHED) + "SELECT * FROM enriched"

SALES_STAGING = with_ctes(ENRICHED, STAGED) + "SELECT * FROM staged"

DAILY_CHANNEL_SALES = with_ctes(ENRICHED, STAGED, DAILY) + "SELECT * FROM daily"

PROMOTION_EFFECTIVENESS = with_ctes(ENRICHED, STAGED, EFFECTIVENESS) + "SELECT * FROM effectiveness"

SALES_SUMMARY = with_ctes(ENRICHED, STAGED, DAILY, SUMMARY) + "SELECT * FROM summary"

PROMOTION_IMPACT = with_ctes(ENRICHED, STAGED, EFFECTIVENESS, IMPACT) + """
SELECT category, brand, sales_channel, year, month, avg_qty_with_promo, avg_qty_without_promo,
  avg_rev_with_promo, avg_rev_without_promo, report_month, quantity_lift_pct, revenue_lift_pct
FROM impact"""

PRODUCT_DIMENSION = with_ctes(ENRICHED, STAGED) + """
SELECT sku, brand, segment, category, pack_type,
  min(sale_date) AS first_seen, max(sale_date) AS last_seen, count(DISTINCT sale_date) AS active_days
FROM staged
GROUP BY sku, brand, segment, category, pack_type"""

CALENDAR_DIMENSION = with_ctes(ENRICHED, STAGED) + """
SELECT DISTINCT sale_date, year, month, quarter, week_of_year, day_of_week, is_weekend,
  strftime(sale_date, '%B') AS month_name, strftime(sale_date, '%A') AS day_name
FROM staged
ORDER BY sale_date"""

KPI_SCORECARDS = with_ctes(ENRICHED, STAGED, DAILY, SUMMARY) + """
SELECT sum(total_revenue) AS total_revenue,
  CAST(sum(total_transactions) AS BIGINT) AS transactions,
  CAST(sum(total_quantity_sold) AS BIGINT) AS units_sold,
  sum(promo_revenue) AS promo_revenue,
  CAST(sum(promo_transactions) AS BIGINT) AS promo_transactions,
  avg(avg_unit_price) AS avg_unit_price
FROM summary"""

SCORECARDS_BY_FILTER = with_ctes(ENRICHED, STAGED, DAILY, SUMMARY) + """
SELECT grouping(month_start) = 1 AS all_months, grouping(sales_channel) = 1 AS all_channels, grouping(region) = 1 AS all_regions,
  month_start, sales_channel, region,
  sum(total_revenue) AS total_revenue, CAST(sum(total_transactions) AS BIGINT) AS transactions,
  CAST(sum(total_quantity_sold) AS BIGINT) AS units_sold, sum(promo_revenue) AS promo_revenue,
  CAST(sum(promo_transactions) AS BIGINT) AS promo_transactions, avg(avg_unit_price) AS avg_unit_price
FROM (SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month_start, * FROM summary)
GROUP BY CUBE (month_start, sales_channel, region)
HAVING count(*) > 0"""

REVENUE_CHANGE_DRIVERS = with_ctes(ENRICHED, STAGED) + """,
sold AS (
  SELECT region, sales_channel, sku, CAST(date_trunc('quarter', sale_date) AS DATE) AS quarter_start,
    sum(sales_quantity) AS units, sum(revenue) AS revenue
  FROM staged WHERE revenue IS NOT NULL GROUP BY ALL
),
earlier AS (SELECT * REPLACE (CAST(quarter_start + INTERVAL 1 YEAR AS DATE) AS quarter_start) FROM sold),
both_years AS (
  SELECT coalesce(a.quarter_start, b.quarter_start) AS quarter_start,
    CASE WHEN a.sku IS NULL THEN b.region ELSE a.region END AS region,
    CASE WHEN a.sku IS NULL THEN b.sales_channel ELSE a.sales_channel END AS sales_channel,
    a.sku IS NOT NULL AS is_now, b.sku IS NOT NULL AS was_then,
    coalesce(a.units, 0) AS u, coalesce(a.revenue, 0) AS r, coalesce(b.units, 0) AS u0, coalesce(b.revenue, 0) AS r0
  FROM sold a FULL JOIN earlier b
    ON a.quarter_start = b.quarter_start AND a.sku = b.sku
    AND a.region IS NOT DISTINCT FROM b.region AND a.sales_channel IS NOT DISTINCT FROM b.sales_channel
)
SELECT region, sales_channel, quarter_start, sum(r) AS revenue, sum(r0) AS prev_revenue,
  coalesce(sum(r - u * r0 / u0) FILTER (WHERE u > 0 AND u0 > 0), 0) AS price_effect,
  coalesce(sum((u - u0) * r0 / u0) FILTER (WHERE u > 0 AND u0 > 0), 0) AS volume_effect,
  coalesce(sum(r - r0) FILTER (WHERE NOT (u > 0 AND u0 > 0)), 0) AS assortment_effect
FROM both_years
GROUP BY region, sales_channel, quarter_start
HAVING bool_or(is_now) AND bool_or(was_then)"""

REVENUE_TREND_MONTHLY = with_ctes(ENRICHED, STAGED, DAILY, SUMMARY) + """
SELECT CAST(date_trunc('month', sale_date) AS DATE) AS period_start, sales_channel,
  sum(total_revenue) AS revenue
FROM summary
GROUP BY 1, 2"""

REVENUE_TREND_WEEKLY = with_ctes(ENRICHED, STAGED, DAILY, SUMMARY) + """
SELECT CAST(date_trunc('week', sale_date) AS DATE) AS period_start, sales_channel,
  sum(total_revenue) AS revenue
FROM summary
GROUP BY 1, 2"""

PROMO_REVENUE_SHARE = with_ctes(ENRICHED, STAGED, DAILY, SUMMARY) + """
SELECT sales_channel, sum(promo_revenue) AS promo_revenue, sum(total_revenue) AS total_revenue,
  sum(promo_revenue) / nullif(sum(total_revenue), 0) AS share
FROM summary
GROUP BY sales_channel"""

PROMO_LIFT_BY_CATEGORY = with_ctes(ENRICHED, STAGED, EFFECTIVENESS, IMPACT) + """
SELECT category, avg(avg_rev_with_promo) AS avg_rev_with_promo,
  avg(avg_rev_without_promo) AS avg_rev_without_promo
FROM impact
GROUP BY category"""

DASHBOARD_FILTER = with_ctes(ENRICHED, STAGED, DAILY, SUMMARY) + """
SELECT * FROM summary
WHERE sale_date BETWEEN DATE '2023-03-01' AND DATE '2023-08-31'
  AND sales_channel IN ('Retail', 'Online')
  AND region IN ('North', 'West')"""

CHANNEL_GROWTH = with_ctes(ENRICHED, STAGED, DAILY, SUMMARY) + """,
yearly AS (
  SELECT CAST(year(sale_date) AS INTEGER) AS year, region, sales_channel, sum(total_revenue) AS revenue
  FROM summary GROUP BY 1, 2, 3
)
SELECT y.year, y.region, y.sales_channel, y.revenue,
  y.revenue / nullif(sum(y.revenue) OVER (PARTITION BY y.year, y.region), 0) AS share,
  y.revenue / nullif(p.revenue, 0) - 1 AS growth
FROM yearly y
LEFT JOIN yearly p
  ON p.year = y.year - 1
 AND p.region IS NOT DISTINCT FROM y.region
 AND p.sales_channel IS NOT DISTINCT FROM y.sales_channel"""

PROMO_RESPONSE_RANKING = with_ctes(ENRICHED, STAGED, EFFECTIVENESS, IMPACT) + """,
means AS (
  SELECT category,
    avg(avg_qty_with_promo) AS qw, avg(avg_qty_without_promo) AS qb,
    avg(avg_rev_with_promo) AS rw, avg(avg_rev_without_promo) AS rb
  FROM impact
  WHERE avg_qty_with_promo IS NOT NULL AND avg_qty_without_promo IS NOT NULL
    AND avg_rev_with_promo IS NOT NULL AND avg_rev_without_promo IS NOT NULL
  GROUP BY category
), lifts AS (
  SELECT category, (qw - qb) / nullif(qb, 0) AS qty_lift, (rw - rb) / nullif(rb, 0) AS rev_lift FROM means
)
SELECT category, qty_lift, rev_lift,
  CASE WHEN rev_lift IS NOT NULL THEN CAST(dense_rank() OVER (ORDER BY rev_lift DESC NULLS LAST) AS INTEGER) END AS rank
FROM lifts"""

SEASONAL_DEMAND = with_ctes(ENRICHED, STAGED, DAILY, SUMMARY) + """,
daily_qty AS (
  SELECT region, sale_date, sum(total_quantity_sold) AS qty FROM summary GROUP BY 1, 2
), monthly AS (
  SELECT region, CAST(month(sale_date) AS INTEGER) AS month, avg(qty) AS mean_daily_qty
  FROM daily_qty GROUP BY 1, 2
)
SELECT region, month, mean_daily_qty,
  mean_daily_qty / nullif(avg(mean_daily_qty) OVER (PARTITION BY region), 0) AS seasonal_index
FROM monthly"""

DELIVERY_HEALTH = with_ctes(ENRICHED, STAGED) + """
SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month_start, region,
  count(*) AS rows,
  avg(delivery_lag) AS mean_lag,
  avg(CASE WHEN stock_level IS NOT NULL THEN CAST(stock_level <= 0 AS DOUBLE) END) AS stockout_rate
FROM staged
GROUP BY 1, 2"""

TOP_SKUS_BY_REGION = with_ctes(ENRICHED, STAGED) + """,
rev AS (
  SELECT region, year, sku, sum(revenue) AS revenue FROM staged GROUP BY 1, 2, 3
)
SELECT * FROM (
  SELECT region, year, sku, revenue,
    CAST(row_number() OVER (PARTITION BY region, year ORDER BY revenue DESC, sku ASC) AS INTEGER) AS rank
  FROM rev WHERE revenue IS NOT NULL
) WHERE rank <= 10"""

BRAND_SHARE_OF_CATEGORY = with_ctes(ENRICHED, STAGED) + """,
rev AS (SELECT year, category, brand, sum(revenue) AS revenue FROM staged GROUP BY 1, 2, 3)
SELECT year, category, brand, revenue,
  revenue / nullif(sum(revenue) OVER (PARTITION BY year, category), 0) AS share
FROM rev"""

CATEGORY_MIX_BY_REGION = with_ctes(ENRICHED, STAGED) + """,
rev AS (SELECT region, year, category, sum(revenue) AS revenue FROM staged GROUP BY 1, 2, 3)
SELECT region, year, category, revenue,
  revenue / nullif(sum(revenue) OVER (PARTITION BY region, year), 0) AS share
FROM rev"""

CHANNEL_REVENUE_PIVOT = with_ctes(ENRICHED, STAGED, DAILY, SUMMARY) + """
SELECT region, CAST(date_trunc('month', sale_date) AS DATE) AS month_start,
  sum(total_revenue) FILTER (WHERE sales_channel = 'Retail') AS retail_revenue,
  sum(total_revenue) FILTER (WHERE sales_channel = 'Discount') AS discount_revenue,
  sum(total_revenue) FILTER (WHERE sales_channel = 'Online') AS online_revenue,
  sum(total_revenue) FILTER (WHERE sales_channel = 'Wholesale') AS wholesale_revenue,
  sum(total_revenue) FILTER (WHERE sales_channel IS NULL
    OR sales_channel NOT IN ('Retail', 'Discount', 'Online', 'Wholesale')) AS other_revenue,
  sum(total_revenue) AS total_revenue
FROM summary
GROUP BY 1, 2"""

REVENUE_PARETO_SKUS = with_ctes(ENRICHED, STAGED) + """,
rev AS (
  SELECT category, sku, sum(revenue) AS revenue FROM staged GROUP BY 1, 2 HAVING sum(revenue) > 0
), ranked AS (
  SELECT category, sku, revenue,
    CAST(row_number() OVER w AS INTEGER) AS rank,
    sum(revenue) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
      / sum(revenue) OVER (PARTITION BY category) AS cumulative_share,
    coalesce(sum(revenue) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
      / sum(revenue) OVER (PARTITION BY category) AS share_before
  FROM rev
  WINDOW w AS (PARTITION BY category ORDER BY revenue DESC, sku ASC)
)
SELECT category, sku, revenue, rank, cumulative_share FROM ranked WHERE share_before < 0.8"""

PROMO_UPLIFT_BY_SKU = with_ctes(ENRICHED, STAGED) + """
SELECT sku,
  count(*) FILTER (WHERE has_promotion) AS promo_rows,
  count(*) FILTER (WHERE NOT has_promotion) AS base_rows,
  avg(sales_quantity) FILTER (WHERE has_promotion) AS avg_qty_promo,
  avg(sales_quantity) FILTER (WHERE NOT has_promotion) AS avg_qty_base,
  avg(sales_quantity) FILTER (WHERE has_promotion)
    / nullif(avg(sales_quantity) FILTER (WHERE NOT has_promotion), 0) - 1 AS lift
FROM staged
GROUP BY sku"""

PROMO_FREQUENCY_BY_SKU = with_ctes(ENRICHED, STAGED) + """
SELECT sku, year, count(*) AS rows, count(*) FILTER (WHERE has_promotion) AS promo_rows,
  CAST(count(*) FILTER (WHERE has_promotion) AS DOUBLE) / count(*) AS promo_share
FROM staged
GROUP BY sku, year"""

SELL_THROUGH_BY_SKU_MONTH = with_ctes(ENRICHED, STAGED) + """
SELECT sku, CAST(date_trunc('month', sale_date) AS DATE) AS month_start,
  CAST(sum(sales_quantity) AS BIGINT) AS units_sold, CAST(sum(delivered_qty) AS BIGINT) AS delivered,
  CAST(sum(sales_quantity) AS DOUBLE) / nullif(CAST(sum(delivered_qty) AS DOUBLE), 0) AS sell_through
FROM staged
WHERE sales_quantity IS NOT NULL AND delivered_qty IS NOT NULL
GROUP BY 1, 2"""

DELIVERY_LAG_DISTRIBUTION = with_ctes(ENRICHED, STAGED) + """,
c AS (
  SELECT region, delivery_lag, count(*) AS rows FROM staged WHERE delivery_lag IS NOT NULL GROUP BY 1, 2
)
SELECT region, delivery_lag, rows, rows / sum(rows) OVER (PARTITION BY region) AS share FROM c"""

TRAILING_7DAY_REVENUE = with_ctes(ENRICHED, STAGED, DAILY, SUMMARY) + """
SELECT a.sale_date, a.sales_channel, a.region,
  sum(b.total_revenue) AS revenue_7d,
  sum(b.total_revenue) / 7.0 AS avg_7d,
  count(*) AS days_present
FROM summary a
JOIN summary b
  ON b.sales_channel IS NOT DISTINCT FROM a.sales_channel
 AND b.region IS NOT DISTINCT FROM a.region
 AND b.sale_date BETWEEN a.sale_date - INTERVAL 6 DAY AND a.sale_date
GROUP BY 1, 2, 3"""

YEAR_OVER_YEAR_MONTHLY = with_ctes(ENRICHED, STAGED, DAILY, SUMMARY) + """,
m AS (
  SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month_start, sales_channel,
    sum(total_revenue) AS revenue
  FROM summary GROUP BY 1, 2
)
SELECT a.month_start, a.sales_channel, a.revenue, p.revenue AS prev_year_revenue,
  a.revenue / nullif(p.revenue, 0) - 1 AS yoy_change
FROM m a
LEFT JOIN m p
  ON p.month_start = CAST(a.month_start - INTERVAL 12 MONTH AS DATE)
 AND p.sales_channel IS NOT DISTINCT FROM a.sales_channel"""

CUMULATIVE_REVENUE_YTD = with_ctes(ENRICHED, STAGED, DAILY, SUMMARY) + """,
d AS (
  SELECT sales_channel, sale_date, sum(total_revenue) AS daily_revenue FROM summary GROUP BY 1, 2
)
SELECT sales_channel, sale_date, daily_revenue,
  sum(daily_revenue) OVER (PARTITION BY sales_channel, year(sale_date) ORDER BY sale_date
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd_revenue
FROM d"""

SALES_ANOMALY_DAYS = with_ctes(ENRICHED, STAGED, DAILY, SUMMARY) + """,
scored AS (
  SELECT a.sale_date, a.sales_channel, a.region, a.total_revenue,
    count(b.total_revenue) AS n, avg(b.total_revenue) AS baseline_mean,
    stddev_samp(b.total_revenue) AS baseline_sd
  FROM summary a
  LEFT JOIN summary b
    ON b.sales_channel IS NOT DISTINCT FROM a.sales_channel
   AND b.region IS NOT DISTINCT FROM a.region
   AND b.sale_date BETWEEN a.sale_date - INTERVAL 28 DAY AND a.sale_date - INTERVAL 1 DAY
  GROUP BY 1, 2, 3, 4
)
SELECT sale_date, sales_channel, region, total_revenue, baseline_mean, baseline_sd,
  (total_revenue - baseline_mean) / baseline_sd AS z
FROM scored
WHERE total_revenue IS NOT NULL AND n >= 14 AND baseline_sd > 0
  AND abs((total_revenue - baseline_mean) / baseline_sd) > 3"""

STOCKOUT_STREAKS = with_ctes(ENRICHED, STAGED) + """,
days AS (SELECT DISTINCT sku, region, sale_date FROM staged WHERE stock_level <= 0),
anchored AS (
  SELECT *, sale_date - CAST(row_number() OVER (PARTITION BY sku, region ORDER BY sale_date) AS INTEGER) AS anchor
  FROM days
)
SELECT sku, region, min(sale_date) AS start_date, max(sale_date) AS end_date, count(*) AS days
FROM anchored
GROUP BY sku, region, anchor
HAVING count(*) >= 3"""

PRICE_CHANGE_EVENTS = with_ctes(ENRICHED, STAGED) + """,
d AS (
  SELECT sku, sales_channel, region, sale_date, avg(price) AS price
  FROM staged GROUP BY 1, 2, 3, 4 HAVING avg(price) IS NOT NULL
), p AS (
  SELECT *,
    lag(sale_date) OVER w AS prev_date,
    lag(price) OVER w AS prev_price
  FROM d
  WINDOW w AS (PARTITION BY sku, sales_channel, region ORDER BY sale_date)
)
SELECT sku, sales_channel, region, sale_date, prev_date, prev_price, price,
  price / nullif(prev_price, 0) - 1 AS change_pct
FROM p
WHERE prev_date IS NOT NULL AND abs(price / nullif(prev_price, 0) - 1) > 0.1"""

PRICE_INDEX_BY_CATEGORY = with_ctes(ENRICHED, STAGED) + """,
m AS (
  SELECT category, CAST(date_trunc('month', sale_date) AS DATE) AS month_start, avg(price) AS mean_price
  FROM staged GROUP BY 1, 2
), b AS (
  SELECT category, min(month_start) AS base_month, arg_min(mean_price, month_start) AS base_price
  FROM m WHERE mean_price IS NOT NULL GROUP BY 1
)
SELECT m.category, m.month_start, m.mean_price, b.base_month,
  m.mean_price / nullif(b.base_price, 0) AS price_index
FROM m LEFT JOIN b ON m.category IS NOT DISTINCT FROM b.category"""

FIRST_SALE_COHORTS = with_ctes(ENRICHED, STAGED) + """,
c AS (
  SELECT sku, CAST(date_trunc('month', min(sale_date)) AS DATE) AS cohort_month FROM staged GROUP BY sku
)
SELECT c.cohort_month, CAST(date_trunc('month', s.sale_date) AS DATE) AS month_start,
  count(DISTINCT s.sku) AS active_skus, sum(s.revenue) AS revenue
FROM staged s JOIN c ON s.sku = c.sku
GROUP BY 1, 2"""

WEEKEND_UPLIFT_BY_CHANNEL = with_ctes(ENRICHED, STAGED, DAILY, SUMMARY) + """,
d AS (
  SELECT sales_channel, sale_date, sum(total_revenue) AS daily_revenue FROM summary GROUP BY 1, 2
)
SELECT sales_channel,
  avg(daily_revenue) FILTER (WHERE dayofweek(sale_date) IN (0, 6)) AS weekend_mean,
  avg(daily_revenue) FILTER (WHERE dayofweek(sale_date) NOT IN (0, 6)) AS weekday_mean,
  avg(daily_revenue) FILTER (WHERE dayofweek(sale_date) IN (0, 6))
    / nullif(avg(daily_revenue) FILTER (WHERE dayofweek(sale_date) NOT IN (0, 6)), 0) - 1 AS uplift
FROM d
GROUP BY sales_channel"""

SALE_ID_UNIQUENESS = with_ctes(ENRICHED, STAGED) + """
SELECT sale_id, count(*) AS n FROM staged WHERE sale_id IS NOT NULL GROUP BY sale_id HAVING count(*) >= 2"""

NULL_REVENUE_QUARANTINE = with_ctes(ENRICHED, STAGED) + """
SELECT *,
  CASE WHEN sales_quantity IS NULL AND price IS NULL THEN 'no_quantity_no_price'
       WHEN sales_quantity IS NULL THEN 'no_quantity'
       WHEN price IS NULL THEN 'no_price' END AS reason
FROM staged WHERE revenue IS NULL"""

NEGATIVE_VALUE_QUARANTINE = with_ctes(ENRICHED, STAGED) + """
SELECT *,
  CASE WHEN sales_quantity < 0 THEN 'negative_quantity'
       WHEN price < 0 THEN 'negative_price'
       ELSE 'negative_stock' END AS reason
FROM staged WHERE sales_quantity < 0 OR price < 0 OR stock_level < 0"""

SOURCE_FRESHNESS = with_ctes(ENRICHED) + """,
spec AS (SELECT warn_after_days, error_after_days FROM check_specs WHERE check_type = 'freshness'
         ORDER BY check_id LIMIT 1),
latest AS (SELECT max(sale_date) AS latest_sale_date FROM enriched)
SELECT latest_sale_date, CAST(DATE '2025-01-02' - latest_sale_date AS BIGINT) AS age_days,
  CASE WHEN latest_sale_date IS NULL OR DATE '2025-01-02' - latest_sale_date > error_after_days THEN 'error'
       WHEN DATE '2025-01-02' - latest_sale_date > warn_after_days THEN 'warn'
       ELSE 'pass' END AS status
FROM latest, spec"""

DUPLICATE_FEED_LINES = """
SELECT date, sku, brand, segment, category, channel, region, pack_type, price_unit, promotion_flag,
  delivery_days, stock_available, delivered_qty, units_sold, count(*) AS copies
FROM sales_feed
GROUP BY ALL
HAVING count(*) >= 2"""

PACK_TYPE_KEY_CONFLICTS = with_ctes(ENRICHED, STAGED) + """
SELECT sale_id, any_value(sale_date) AS sale_date, any_value(sku) AS sku,
  any_value(sales_channel) AS sales_channel, any_value(region) AS region,
  list_sort(list_distinct(list(pack_type))) AS pack_types,
  bool_or(pack_type IS NULL) AS has_null_pack,
  count(*) AS rows
FROM staged
GROUP BY sale_id
HAVING count(DISTINCT pack_type) + max(CASE WHEN pack_type IS NULL THEN 1 ELSE 0 END) >= 2"""

RAW_COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS null_count,
  count(DISTINCT {c}) AS distinct_count,
  {"count(*) FILTER (WHERE regexp_full_match(" + c + ", '[ \\t\\n\\r]*'))" if t == "s" else "0"} AS blank_count
FROM sales_feed"""
    for c, t in (
        ("date", "s"), ("sku", "s"), ("brand", "s"), ("segment", "s"), ("category", "s"),
        ("channel", "s"), ("region", "s"), ("pack_type", "s"), ("price_unit", "n"),
        ("promotion_flag", "n"), ("delivery_days", "n"), ("stock_available", "n"),
        ("delivered_qty", "n"), ("units_sold", "n"),
    )
)

CANONICAL_DIMENSION_VALUES = """
WITH canon(column_name, value) AS (
  VALUES ('channel', 'Retail'), ('channel', 'Discount'), ('channel', 'Online'), ('channel', 'Wholesale'),
         ('region', 'North'), ('region', 'South'), ('region', 'Central'), ('region', 'West')
), raw AS (
  SELECT 'channel' AS column_name, channel AS raw_value, count(*) AS rows
  FROM sales_feed WHERE channel IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'region', region, count(*) FROM sales_feed WHERE region IS NOT NULL GROUP BY 2
)
SELECT r.column_name, r.raw_value, c.value AS canonical_value, r.rows
FROM raw r
LEFT JOIN canon c
  ON c.column_name = r.column_name
 AND lower(regexp_replace(r.raw_value, '^\\s+|\\s+$', '', 'g')) = lower(c.value)"""

REVENUE_RECONCILIATION = with_ctes(ENRICHED, STAGED, DAILY, SUMMARY) + """,
s AS (SELECT sale_date, count(*) AS staged_rows, sum(revenue) AS staged_revenue FROM staged GROUP BY 1),
d AS (SELECT sale_date, sum(total_revenue) AS channel_revenue FROM daily GROUP BY 1),
m AS (SELECT sale_date, sum(total_revenue) AS summary_revenue,
        CAST(sum(total_transactions) AS BIGINT) AS summary_transactions FROM summary GROUP BY 1)
SELECT s.sale_date, staged_rows, staged_revenue, channel_revenue, summary_revenue, summary_transactions,
  ((staged_revenue IS NULL AND channel_revenue IS NULL AND summary_revenue IS NULL)
   OR (abs(staged_revenue - channel_revenue) <= 1e-9 * greatest(abs(staged_revenue), abs(channel_revenue))
       AND abs(staged_revenue - summary_revenue) <= 1e-9 * greatest(abs(staged_revenue), abs(summary_revenue))
       AND abs(channel_revenue - summary_revenue) <= 1e-9 * greatest(abs(channel_revenue), abs(summary_revenue))))
  AND coalesce(staged_rows = summary_transactions, false) AS matches
FROM s LEFT JOIN d USING (sale_date) LEFT JOIN m USING (sale_date)"""

# NFC normalisation and edge trimming of brand, segment and category, as the two reports compare them.
_NORMALIZED = """
normalized AS (
  SELECT sku, sale_date,
    regexp_replace(nfc_normalize(brand), '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g') AS brand,
    regexp_replace(nfc_normalize(segment), '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g') AS segment,
    regexp_replace(nfc_normalize(category), '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g') AS category,
    brand IS NULL AS brand_null, segment IS NULL AS segment_null, category IS NULL AS category_null
  FROM staged
)"""

REBRANDED_SKUS = with_ctes(ENRICHED, STAGED, _NORMALIZED) + """,
pairs AS (
  SELECT sku, brand, min(sale_date) AS first_day, max(sale_date) AS last_day
  FROM normalized WHERE NOT brand_null GROUP BY 1, 2
)
SELECT sku, count(*) AS brand_count, list_sort(list(brand)) AS brands,
  arg_min(brand, (first_day, brand)) AS first_brand,
  arg_min(brand, (-(last_day - DATE '1970-01-01'), brand)) AS latest_brand
FROM pairs
GROUP BY sku
HAVING count(*) >= 2"""

PRODUCT_ATTRIBUTE_HISTORY = with_ctes(ENRICHED, STAGED, _NORMALIZED) + """,
t AS (
  SELECT sku, brand, segment, category, min(sale_date) AS valid_from, count(*) AS rows
  FROM normalized WHERE NOT brand_null AND NOT segment_null AND NOT category_null
  GROUP BY 1, 2, 3, 4
)
SELECT sku, brand, segment, category, valid_from,
  CAST(lead(valid_from) OVER w - INTERVAL 1 DAY AS DATE) AS valid_to,
  lead(valid_from) OVER w IS NULL AS is_current,
  rows
FROM t
WINDOW w AS (PARTITION BY sku ORDER BY valid_from, brand, segment, category)"""

MISSING_SALE_DAYS = with_ctes(ENRICHED, STAGED) + """,
in_span AS (SELECT * FROM staged WHERE sale_date BETWEEN DATE '2022-01-01' AND DATE '2024-12-31'),
pairs AS (SELECT DISTINCT sales_channel, region FROM in_span),
days AS (SELECT CAST(d AS DATE) AS missing_date
         FROM generate_series(DATE '2022-01-01', DATE '2024-12-31', INTERVAL 1 DAY) t(d))
SELECT p.sales_channel, p.region, d.missing_date
FROM pairs p CROSS JOIN days d
WHERE NOT EXISTS (
  SELECT 1 FROM in_span s
  WHERE s.sales_channel IS NOT DISTINCT FROM p.sales_channel
    AND s.region IS NOT DISTINCT FROM p.region
    AND s.sale_date = d.missing_date)"""

# Failures of each declared check over the models it names, keyed by check_id.
CHECK_RESULTS = """
product AS (SELECT sku, pack_type FROM staged GROUP BY sku, brand, segment, category, pack_type),
calendar AS (SELECT DISTINCT sale_date FROM staged),
check_results AS (
  SELECT c.check_id, c.model, c.column_name, c.check_type,
    CASE
      WHEN c.check_type = 'not_null' AND c.model = 'sales_staging' AND c.column_name = 'sale_id'
        THEN (SELECT count(*) FROM staged WHERE sale_id IS NULL)
      WHEN c.check_type = 'not_null' AND c.model = 'sales_staging' AND c.column_name = 'sale_date'
        THEN (SELECT count(*) FROM staged WHERE sale_date IS NULL)
      WHEN c.check_type = 'not_null' AND c.model = 'sales_staging' AND c.column_name = 'revenue'
        THEN (SELECT count(*) FROM staged WHERE revenue IS NULL)
      WHEN c.check_type = 'unique' AND c.model = 'sales_staging' AND c.column_name = 'sale_id'
        THEN (SELECT count(*) FROM (SELECT sale_id FROM staged WHERE sale_id IS NOT NULL
                                    GROUP BY sale_id HAVING count(*) > 1))
      WHEN c.check_type = 'not_null' AND c.model = 'sales_summary' AND c.column_name = 'sale_date'
        THEN (SELECT count(*) FROM summary WHERE sale_date IS NULL)
      WHEN c.check_type = 'not_null' AND c.model = 'sales_summary' AND c.column_name = 'total_revenue'
        THEN (SELECT count(*) FROM summary WHERE total_revenue IS NULL)
      WHEN c.check_type = 'not_null' AND c.model = 'promotion_impact' AND c.column_name = 'category'
        THEN (SELECT count(*) FROM impact WHERE category IS NULL)
      WHEN c.check_type = 'not_null' AND c.model = 'product_dimension' AND c.column_name = 'sku'
        THEN (SELECT count(*) FROM product WHERE sku IS NULL)
      WHEN c.check_type = 'not_null' AND c.model = 'product_dimension' AND c.column_name = 'pack_type'
        THEN (SELECT count(*) FROM product WHERE pack_type IS NULL)
      WHEN c.check_type = 'unique' AND c.model = 'calendar_dimension' AND c.column_name = 'sale_date'
        THEN (SELECT count(*) FROM (SELECT sale_date FROM calendar WHERE sale_date IS NOT NULL
                                    GROUP BY 1 HAVING count(*) > 1))
      WHEN c.check_type = 'not_null' AND c.model = 'calendar_dimension' AND c.column_name = 'sale_date'
        THEN (SELECT count(*) FROM calendar WHERE sale_date IS NULL)
    END AS failures
  FROM check_specs c
  WHERE c.check_type IN ('not_null', 'unique')
)"""

QUALITY_SUITE = with_ctes(ENRICHED, STAGED, DAILY, SUMMARY, EFFECTIVENESS, IMPACT, CHECK_RESULTS) + """
SELECT check_id, model, column_name, check_type, CAST(failures AS BIGINT) AS failures,
  CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM check_results"""


# Drop files -------------------------------------------------------------------------------------

_NAME = r"'^(.*)_v([0-9]+)\.csv$'"
_DAY = r"'_([0-9]{8})_v[0-9]+\.csv$'"
_PARSED = "CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END"

DROP_LINES = f"""
lines AS (
  SELECT * EXCLUDE (rn),
    regexp_extract(source_file, {_NAME}, 1) AS batch,
    CAST(regexp_extract(source_file, {_NAME}, 2) AS INTEGER) AS version,
    CAST(strptime(regexp_extract(source_file, {_DAY}, 1), '%Y%m%d') AS DATE) AS batch_date,
    {_PARSED} AS parsed_date
  FROM (SELECT *, row_number() OVER (PARTITION BY source_file, line_no ORDER BY landed_at) AS rn FROM feed_drops)
  WHERE rn = 1
)"""

CURRENT = """
current_lines AS (
  SELECT * FROM lines l WHERE version = (SELECT max(version) FROM lines m WHERE m.batch = l.batch)
)"""

DROP_CURRENT_ROWS = with_ctes(DROP_LINES, CURRENT) + """
SELECT date, sku, brand, segment, category, channel, region, pack_type, price_unit, promotion_flag,
  delivery_days, stock_available, delivered_qty, units_sold, source_file, line_no, batch, version, landed_at
FROM current_lines"""

_DROP_STAGED = """
drop_staged AS (
  SELECT
    md5(concat_ws('-',
      coalesce(CAST(parsed_date AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
      coalesce(sku, '_dbt_utils_surrogate_key_null_'),
      coalesce(channel, '_dbt_utils_surrogate_key_null_'),
      coalesce(region, '_dbt_utils_surrogate_key_null_'))) AS sale_id,
    parsed_date AS sale_date, sku, brand, segment, category, channel AS sales_channel, region, pack_type,
    price_unit AS price, units_sold AS sales_quantity, stock_available AS stock_level,
    delivery_days AS delivery_lag, delivered_qty,
    coalesce(CAST(promotion_flag AS BOOLEAN), false) AS has_promotion,
    CAST(units_sold AS DOUBLE) * price_unit AS revenue,
    CAST(year(parsed_date) AS BIGINT) AS year, CAST(month(parsed_date) AS BIGINT) AS month,
    CAST(quarter(parsed_date) AS BIGINT) AS quarter, CAST(dayofweek(parsed_date) + 1 AS BIGINT) AS day_of_week,
    CAST(weekofyear(parsed_date) AS BIGINT) AS week_of_year, dayofweek(parsed_date) IN (0, 6) AS is_weekend,
    source_file, line_no
  FROM current_lines
  WHERE parsed_date IS NOT NULL
)"""

MERGED = """
merged AS (
  SELECT *, CAST(NULL AS VARCHAR) AS source_file, CAST(NULL AS BIGINT) AS line_no FROM staged
  UNION ALL
  SELECT * FROM drop_staged
)"""

HISTORY_MERGE = with_ctes(ENRICHED, STAGED, DROP_LINES, CURRENT, _DROP_STAGED, MERGED) + "SELECT * FROM merged"

INCREMENTAL_SALES_SUMMARY = with_ctes(
    ENRICHED, STAGED, DROP_LINES, CURRENT, _DROP_STAGED, MERGED,
    DAILY.replace("FROM staged", "FROM merged"), SUMMARY,
) + "SELECT * FROM summary"

#: The drop lines in the history at the end of every landing day, and what changed from one to the next.
KNOWN_LINES = """
days AS (
  SELECT run_date, lead(run_date) OVER (ORDER BY run_date) AS next_date
  FROM (SELECT DISTINCT CAST(landed_at AS DATE) AS run_date FROM feed_drops)
),
known AS (
  SELECT run_date, next_date, source_file, line_no, parsed_date AS sale_date, CAST(units_sold AS DOUBLE) * price_unit AS revenue
  FROM (
    SELECT *, max(version) OVER (PARTITION BY run_date, batch) AS newest
    FROM days JOIN lines ON CAST(landed_at AS DATE) <= run_date
  )
  WHERE version = newest AND parsed_date IS NOT NULL
),
moves AS (
  SELECT coalesce(a.run_date, b.next_date) AS run_date, coalesce(a.sale_date, b.sale_date) AS sale_date, b.line_no IS NULL AS added
  FROM known a FULL JOIN (SELECT * FROM known WHERE next_date IS NOT NULL) b
    ON a.run_date = b.next_date AND a.source_file = b.source_file AND a.line_no = b.line_no
  WHERE a.line_no IS NULL OR b.line_no IS NULL
)"""

DAILY_DROP_RUNS = with_ctes(ENRICHED, STAGED, DROP_LINES, KNOWN_LINES) + """
SELECT run_date,
  (SELECT count(DISTINCT (source_file, landed_at)) FROM feed_drops WHERE CAST(landed_at AS DATE) = run_date) AS landings,
  (SELECT count(*) FROM moves m WHERE m.run_date = d.run_date AND added) AS rows_added,
  (SELECT count(*) FROM moves m WHERE m.run_date = d.run_date AND NOT added) AS rows_removed,
  (SELECT count(*) FROM lines WHERE CAST(landed_at AS DATE) = run_date AND parsed_date IS NULL) AS quarantined,
  (SELECT count(DISTINCT date_trunc('month', sale_date)) FROM moves m WHERE m.run_date = d.run_date) AS months_changed,
  (SELECT count(*) FROM staged) + (SELECT count(*) FROM known k WHERE k.run_date = d.run_date) AS history_rows,
  (SELECT sum(revenue) FROM (SELECT revenue FROM staged UNION ALL SELECT revenue FROM known k WHERE k.run_date = d.run_date)) AS history_revenue
FROM days d"""

REVENUE_REVISIONS = with_ctes(ENRICHED, STAGED, DROP_LINES, KNOWN_LINES) + """,
revised AS (
  SELECT sale_date, run_date, count(*) FILTER (WHERE added) AS lines_added, count(*) FILTER (WHERE NOT added) AS lines_removed
  FROM moves GROUP BY sale_date, run_date
),
fed AS (SELECT sale_date, sum(revenue) AS revenue FROM staged GROUP BY sale_date),
dropped AS (SELECT run_date, next_date, sale_date, sum(revenue) AS revenue FROM known GROUP BY run_date, next_date, sale_date)
SELECT r.sale_date, r.run_date AS revised_on, lines_added, lines_removed,
  CASE WHEN f.revenue IS NOT NULL OR b.revenue IS NOT NULL THEN coalesce(f.revenue, 0) + coalesce(b.revenue, 0) END AS revenue_before,
  CASE WHEN f.revenue IS NOT NULL OR a.revenue IS NOT NULL THEN coalesce(f.revenue, 0) + coalesce(a.revenue, 0) END AS revenue_after
FROM revised r
LEFT JOIN fed f ON f.sale_date = r.sale_date
LEFT JOIN dropped b ON b.sale_date = r.sale_date AND b.next_date = r.run_date
LEFT JOIN dropped a ON a.sale_date = r.sale_date AND a.run_date = r.run_date"""

LATE_ARRIVAL_REPORT = with_ctes(DROP_LINES) + """
SELECT source_file, any_value(batch_date) AS batch_date, any_value(version) AS version,
  min(landed_at) AS first_landed_at,
  date_diff('microsecond', CAST(any_value(batch_date) AS TIMESTAMPTZ), min(landed_at)) / 3600000000.0 AS landing_delay_hours,
  count(DISTINCT line_no) AS lines,
  count(*) FILTER (WHERE parsed_date IS NULL) AS undated_lines,
  count(*) FILTER (WHERE parsed_date < batch_date - 1) AS late_lines,
  CAST(max((batch_date - 1) - parsed_date) AS INTEGER) AS max_lateness_days
FROM lines
GROUP BY source_file"""

RELANDED_FILES = """
WITH per_line AS (
  SELECT source_file, line_no, count(*) AS n,
    count(DISTINCT (date, sku, brand, segment, category, channel, region, pack_type, price_unit,
                    promotion_flag, delivery_days, stock_available, delivered_qty, units_sold)) AS k
  FROM feed_drops GROUP BY 1, 2
), files AS (
  SELECT source_file, count(DISTINCT landed_at) AS landings, min(landed_at) AS first_landed_at,
    max(landed_at) AS last_landed_at, count(DISTINCT line_no) AS lines
  FROM feed_drops GROUP BY 1 HAVING count(DISTINCT landed_at) >= 2
)
SELECT f.source_file, f.landings, f.first_landed_at, f.last_landed_at, f.lines,
  bool_and(p.n = f.landings AND p.k = 1) AS identical
FROM files f JOIN per_line p USING (source_file)
GROUP BY ALL"""

DROP_FRESHNESS = f"""
WITH spec AS (SELECT warn_after_days, error_after_days FROM check_specs WHERE check_type = 'freshness'
              ORDER BY check_id LIMIT 1),
latest AS (
  SELECT regexp_extract(source_file, '^incoming/([^/]+)/', 1) AS sender,
    max(CAST(strptime(regexp_extract(source_file, {_DAY}, 1), '%Y%m%d') AS DATE)) AS latest_batch_date
  FROM feed_drops GROUP BY 1
)
SELECT sender, latest_batch_date, CAST(DATE '2025-04-07' - latest_batch_date AS INTEGER) AS age_days,
  CASE WHEN DATE '2025-04-07' - latest_batch_date > error_after_days THEN 'error'
       WHEN DATE '2025-04-07' - latest_batch_date > warn_after_days THEN 'warn' ELSE 'pass' END AS status
FROM latest, spec"""

BATCH_VERSION_TOTALS = with_ctes(DROP_LINES) + """,
v AS (
  SELECT batch, version, count(*) AS lines, CAST(sum(units_sold) AS BIGINT) AS units,
    sum(units_sold * price_unit) FILTER (WHERE units_sold IS NOT NULL AND price_unit IS NOT NULL) AS revenue
  FROM lines GROUP BY 1, 2
)
SELECT batch, version, lines, units, revenue, version = max(version) OVER (PARTITION BY batch) AS is_current
FROM v
QUALIFY count(*) OVER (PARTITION BY batch) > 1"""

DROP_INGEST = with_ctes(DROP_LINES) + """
SELECT parsed_date AS sale_date, sku, brand, segment, category, channel, region, pack_type, price_unit,
  promotion_flag, delivery_days, stock_available, delivered_qty, units_sold, source_file, line_no, landed_at
FROM lines
WHERE parsed_date IS NOT NULL"""

STREAM_DAILY_REVENUE = with_ctes(DROP_LINES, CURRENT) + """
SELECT parsed_date AS sale_date, channel AS sales_channel, region, count(*) AS lines,
  CAST(sum(units_sold) AS BIGINT) AS units, sum(CAST(units_sold AS DOUBLE) * price_unit) AS revenue
FROM current_lines
WHERE parsed_date IS NOT NULL AND parsed_date >= batch_date - 7
GROUP BY 1, 2, 3"""


DROP_INGEST_QUARANTINE = with_ctes(DROP_LINES) + """
SELECT source_file, line_no, date, sku, brand, segment, category, channel, region, pack_type, price_unit,
  promotion_flag, delivery_days, stock_available, delivered_qty, units_sold, landed_at
FROM lines
WHERE parsed_date IS NULL"""

STREAM_TOO_LATE_LINES = with_ctes(DROP_LINES, CURRENT) + """
SELECT source_file, line_no, batch_date, parsed_date AS sale_date, CAST(batch_date - parsed_date AS INTEGER) AS days_late,
  sku, brand, segment, category, channel, region, pack_type, price_unit, promotion_flag, delivery_days,
  stock_available, delivered_qty, units_sold
FROM current_lines
WHERE parsed_date < batch_date - 7"""


# Estimates ---------------------------------------------------------------------------------------

PRICE_ELASTICITY_BY_CATEGORY = with_ctes(ENRICHED, STAGED) + """,
counted AS (
  SELECT category, ln(price) AS x, ln(CAST(sales_quantity AS DOUBLE)) AS y
  FROM staged WHERE sales_quantity > 0 AND price > 0
), m AS (
  SELECT category, count(*) AS n_rows, avg(x) AS mx, avg(y) AS my,
    var_pop(x) AS vx, var_pop(y) AS vy, covar_pop(x, y) AS cxy
  FROM counted GROUP BY category
)
SELECT category, n_rows,
  CASE WHEN n_rows >= 2 AND vx > 0 THEN cxy / vx END AS elasticity,
  CASE WHEN n_rows >= 2 AND vx > 0 THEN my - cxy / vx * mx END AS intercept,
  CASE WHEN n_rows >= 2 AND vx > 0 AND vy > 0 THEN cxy * cxy / (vx * vy) END AS r_squared
FROM m"""


# The staged rows with channel and region spellings mapped to their canonical values.
CANONICAL_STAGED = """
canon_staged AS (
  SELECT * REPLACE (
    CASE lower(regexp_replace(sales_channel, '^\\s+|\\s+$', '', 'g'))
      WHEN 'retail' THEN 'Retail' WHEN 'discount' THEN 'Discount'
      WHEN 'online' THEN 'Online' WHEN 'wholesale' THEN 'Wholesale'
      ELSE sales_channel END AS sales_channel,
    CASE lower(regexp_replace(region, '^\\s+|\\s+$', '', 'g'))
      WHEN 'north' THEN 'North' WHEN 'south' THEN 'South'
      WHEN 'central' THEN 'Central' WHEN 'west' THEN 'West'
      ELSE region END AS region)
  FROM staged
)"""

CANONICAL_SALES_SUMMARY = with_ctes(
    ENRICHED, STAGED, CANONICAL_STAGED, DAILY.replace("FROM staged", "FROM canon_staged"), SUMMARY
) + "SELECT * FROM summary"
