-- One row per call-count row and rule it breaks.
WITH per_id AS (SELECT id, COUNT(*) AS copies FROM call_stats GROUP BY id),
profiles AS (SELECT DISTINCT id FROM staff_profiles),
rows AS (
  SELECT c.*, p.copies, (s.id IS NOT NULL) AS has_profile
  FROM call_stats c JOIN per_id p ON p.id = c.id LEFT JOIN profiles s ON s.id = c.id
)
SELECT id, area, calls_made, calls_successful, 'area_missing' AS rule FROM rows WHERE area IS NULL
UNION ALL SELECT id, area, calls_made, calls_successful, 'calls_missing' FROM rows WHERE calls_made IS NULL OR calls_successful IS NULL
UNION ALL SELECT id, area, calls_made, calls_successful, 'calls_negative' FROM rows WHERE calls_made < 0 OR calls_successful < 0
UNION ALL SELECT id, area, calls_made, calls_successful, 'no_calls' FROM rows WHERE calls_made = 0
UNION ALL SELECT id, area, calls_made, calls_successful, 'success_exceeds_calls' FROM rows WHERE calls_successful > calls_made
UNION ALL SELECT id, area, calls_made, calls_successful, 'id_repeated' FROM rows WHERE copies > 1
UNION ALL SELECT id, area, calls_made, calls_successful, 'no_profile' FROM rows WHERE NOT has_profile
