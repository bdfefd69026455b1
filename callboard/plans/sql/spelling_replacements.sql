WITH spellings AS (
    SELECT 'call_stats' AS table_name, 'area' AS column_name, area AS value FROM call_stats
    UNION ALL SELECT 'deals', 'country', country FROM deals
    UNION ALL SELECT 'deals', 'product_sold', product_sold FROM deals
), counted AS (
    SELECT *, COUNT(*) AS rows FROM spellings WHERE value IS NOT NULL GROUP BY ALL
), best AS (
    SELECT *, FIRST_VALUE(value) OVER (
        PARTITION BY table_name, column_name, lower(trim(value, E' \t\n\r')) ORDER BY rows DESC, value
    ) AS replacement FROM counted
)
SELECT table_name, column_name, value, replacement, rows FROM best WHERE value <> replacement
