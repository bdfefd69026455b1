-- Unrounded share of successful calls per row.
SELECT id, area, CASE WHEN calls_made <> 0 THEN calls_successful::DOUBLE / calls_made::DOUBLE END AS success_ratio FROM call_stats
