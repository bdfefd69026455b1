WITH ranked AS (
    SELECT *, RANK() OVER (PARTITION BY id ORDER BY reported_at DESC NULLS LAST) AS age FROM sales_feed
), latest AS (
    SELECT DISTINCT * FROM ranked WHERE age = 1 AND sold_at IS NOT NULL AND quantity IS DISTINCT FROM 0
)
SELECT country, CAST(sold_at AS DATE) AS day, COUNT(*) AS sales, CAST(SUM(quantity) AS BIGINT) AS units
FROM latest GROUP BY ALL
