-- Every call-count row ranked in its department by successful calls.
SELECT id, area, calls_successful, CAST(rank() OVER (PARTITION BY area ORDER BY calls_successful DESC NULLS LAST) AS INTEGER) AS rank FROM call_stats
