-- Percentage of successful calls per row, rounded half up to two decimals.
SELECT id, area, CAST(CASE WHEN calls_made <> 0 THEN sign(calls_successful) * sign(calls_made) * ((20000 * abs(calls_successful::HUGEINT) + abs(calls_made::HUGEINT)) // (2 * abs(calls_made::HUGEINT))) END AS DOUBLE) / 100 AS success_percent FROM call_stats
