-- The three rows per department with the most calls made, ties kept.
SELECT * FROM (SELECT id, area, calls_made, calls_successful, CAST(rank() OVER (PARTITION BY area ORDER BY calls_made DESC NULLS LAST) AS INTEGER) AS rank FROM call_stats) WHERE rank <= 3
