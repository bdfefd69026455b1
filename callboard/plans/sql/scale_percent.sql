-- Unrounded percentage of successful calls per row.
SELECT id, area, CASE WHEN calls_made <> 0 THEN (calls_successful::DOUBLE * 100) / calls_made::DOUBLE END AS success_percent FROM call_stats
