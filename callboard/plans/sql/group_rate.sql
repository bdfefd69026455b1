-- Percentage of successful calls per department as a ratio of sums, rounded half up.
WITH sums AS (SELECT area, SUM(calls_successful) AS calls_successful, SUM(calls_made) AS calls_made FROM call_stats GROUP BY area)
SELECT area, CAST(CASE WHEN calls_made <> 0 THEN sign(calls_successful) * sign(calls_made) * ((20000 * abs(calls_successful::HUGEINT) + abs(calls_made::HUGEINT)) // (2 * abs(calls_made::HUGEINT))) END AS DOUBLE) / 100 AS percentage_successful FROM sums
