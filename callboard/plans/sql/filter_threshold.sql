-- Call counts whose rounded share of successful calls is above 0.75.
SELECT * FROM (SELECT id, area, calls_made, calls_successful, CASE WHEN calls_made <> 0 THEN sign(calls_successful) * sign(calls_made) * CAST(((200 * abs(calls_successful::HUGEINT) + abs(calls_made::HUGEINT)) // (2 * abs(calls_made::HUGEINT))) AS DOUBLE) / 100 END AS share FROM call_stats) WHERE share > 0.75
