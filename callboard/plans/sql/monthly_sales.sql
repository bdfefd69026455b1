WITH ranked AS (
    SELECT *, RANK() OVER (PARTITION BY id ORDER BY reported_at DESC NULLS LAST) AS age FROM sales_feed
), latest AS (
    SELECT DISTINCT * FROM ranked WHERE age = 1 AND sold_at IS NOT NULL AND quantity IS DISTINCT FROM 0
), months AS (
    SELECT area, CAST(date_trunc('month', sold_at) AS DATE) AS month, COUNT(*) AS sales, CAST(SUM(quantity) AS BIGINT) AS units
    FROM latest JOIN (SELECT DISTINCT id AS caller, area FROM call_stats) ON caller = caller_id
    GROUP BY ALL
)
SELECT now.area, now.month, now.sales, now.units, before.units AS previous_units,
    CAST(CASE WHEN before.units <> 0 THEN
        sign(now.units - before.units) * sign(before.units)
        * ((abs(now.units - before.units)::HUGEINT * 20000 + abs(before.units)) // (2 * abs(before.units)))
    END AS DOUBLE) / 100 AS change_percent
FROM months AS now
LEFT JOIN months AS before
    ON before.area IS NOT DISTINCT FROM now.area AND before.month = now.month - INTERVAL 1 MONTH
