WITH ranked AS (
    SELECT *, RANK() OVER (PARTITION BY id ORDER BY reported_at DESC NULLS LAST) AS age FROM sales_feed
), bought AS (
    SELECT DISTINCT * FROM ranked
    WHERE age = 1 AND quantity IS DISTINCT FROM 0 AND company IS NOT NULL AND sold_at <> TIMESTAMP '1970-01-01'
), gaps AS (
    SELECT *, LAG(sold_at) OVER (PARTITION BY company ORDER BY sold_at) AS before FROM bought
), numbered AS (
    SELECT *, SUM(CASE WHEN sold_at - before <= INTERVAL 336 HOUR THEN 0 ELSE 1 END)
        OVER (PARTITION BY company ORDER BY sold_at ROWS UNBOUNDED PRECEDING) AS episode FROM gaps
), episodes AS (
    SELECT company, MIN(sold_at) AS episode_start, MAX(sold_at) AS episode_end, COUNT(*) AS sales,
        CAST(SUM(quantity) AS BIGINT) AS units FROM numbered GROUP BY company, episode
)
SELECT *, (epoch_us(episode_start) - epoch_us(LAG(episode_end) OVER (PARTITION BY company ORDER BY episode_start)))
    // 86400000000 AS quiet_days
FROM episodes
