WITH ranked AS (
    SELECT *, RANK() OVER (PARTITION BY id ORDER BY reported_at DESC NULLS LAST) AS age FROM sales_feed
), bought AS (
    SELECT DISTINCT * FROM ranked
    WHERE age = 1 AND quantity IS DISTINCT FROM 0 AND company IS NOT NULL AND sold_at <> TIMESTAMP '1970-01-01'
), items AS (
    SELECT DISTINCT company, CAST(sold_at AS DATE) AS day, product_sold AS product FROM bought WHERE product_sold IS NOT NULL
), alone AS (
    SELECT product, COUNT(*) AS baskets FROM items GROUP BY product
), pairs AS (
    SELECT a.product AS product_a, b.product AS product_b, COUNT(*) AS baskets
    FROM items AS a JOIN items AS b USING (company, day) WHERE a.product < b.product GROUP BY ALL
)
SELECT product_a, product_b, pairs.baskets,
    CAST(pairs.baskets AS DOUBLE) * (SELECT COUNT(*) FROM (SELECT DISTINCT company, day FROM items))
        / (CAST(a.baskets AS DOUBLE) * b.baskets) AS lift
FROM pairs JOIN alone AS a ON a.product = product_a JOIN alone AS b ON b.product = product_b
