WITH versions AS (
    SELECT DISTINCT * FROM sales_feed
), dated AS (
    SELECT mine.*, CAST(date_trunc('month', sold_at) AS DATE) AS month, (
        SELECT MIN(other.reported_at) FROM versions AS other
        WHERE other.id = mine.id AND (mine.reported_at IS NULL OR other.reported_at > mine.reported_at)
    ) AS later FROM versions AS mine
), states AS (
    SELECT *, later IS NULL AS final,
        COALESCE(reported_at < month + INTERVAL 1 MONTH, TRUE) AND COALESCE(later >= month + INTERVAL 1 MONTH, TRUE) AS closing
    FROM dated WHERE sold_at IS NOT NULL AND quantity IS DISTINCT FROM 0
)
SELECT area, month,
    COUNT(*) FILTER (closing) AS closing_sales, CAST(SUM(quantity) FILTER (closing) AS BIGINT) AS closing_units,
    COUNT(*) FILTER (final) AS final_sales, CAST(SUM(quantity) FILTER (final) AS BIGINT) AS final_units
FROM states JOIN (SELECT DISTINCT id AS caller, area FROM call_stats) ON caller = caller_id
WHERE closing OR final
GROUP BY area, month
