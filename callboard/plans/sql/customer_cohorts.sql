WITH ranked AS (
    SELECT *, RANK() OVER (PARTITION BY id ORDER BY reported_at DESC NULLS LAST) AS age FROM sales_feed
), bought AS (
    SELECT DISTINCT * FROM ranked
    WHERE age = 1 AND quantity IS DISTINCT FROM 0 AND company IS NOT NULL AND sold_at <> TIMESTAMP '1970-01-01'
), months AS (
    SELECT company, CAST(date_trunc('month', sold_at) AS DATE) AS month, SUM(quantity) AS units FROM bought GROUP BY ALL
), cohorts AS (
    SELECT *, MIN(month) OVER (PARTITION BY company) AS cohort FROM months
), sizes AS (
    SELECT cohort, COUNT(DISTINCT company) AS size FROM cohorts GROUP BY cohort
)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INT) AS months_after, COUNT(*) AS companies,
    CAST((COUNT(*) * 20000 + size) // (2 * size) AS DOUBLE) / 100 AS share_percent, CAST(SUM(units) AS BIGINT) AS units
FROM cohorts JOIN sizes USING (cohort)
GROUP BY cohort, month, size
