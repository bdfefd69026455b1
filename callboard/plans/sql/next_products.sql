WITH ranked AS (
    SELECT *, RANK() OVER (PARTITION BY id ORDER BY reported_at DESC NULLS LAST) AS age FROM sales_feed
), latest AS (
    SELECT DISTINCT * FROM ranked WHERE age = 1 AND sold_at IS NOT NULL AND quantity IS DISTINCT FROM 0
        AND company IS NOT NULL AND product_sold IS NOT NULL
), following AS (
    SELECT company, sold_at, LEAD(sold_at) OVER (PARTITION BY company ORDER BY sold_at) AS next_at
    FROM (SELECT DISTINCT company, sold_at FROM latest)
), pairs AS (
    SELECT a.product_sold, b.product_sold AS next_product, COUNT(*) AS followups
    FROM latest AS a
    JOIN following AS f ON f.company = a.company AND f.sold_at = a.sold_at
    JOIN latest AS b ON b.company = a.company AND b.sold_at = f.next_at
    GROUP BY ALL
)
SELECT *, RANK() OVER (PARTITION BY product_sold ORDER BY followups DESC) AS rank
FROM pairs
QUALIFY rank <= 3
