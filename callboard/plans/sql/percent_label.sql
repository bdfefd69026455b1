-- Rounded percentage of successful calls per row as the shortest label ending in %.
SELECT id, area,
       regexp_replace(CAST(CAST(CASE WHEN calls_made <> 0 THEN sign(calls_successful) * sign(calls_made) * ((20000 * abs(calls_successful::HUGEINT) + abs(calls_made::HUGEINT)) // (2 * abs(calls_made::HUGEINT))) END AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS VARCHAR), '(\.[0-9])0$', '\1') || '%' AS success_label
FROM call_stats
