-- Per country text: sales, units, distinct companies and callers, and the share of all units in percent.
WITH totals AS (
  SELECT country, COUNT(*)::BIGINT AS sales, SUM(quantity)::BIGINT AS units,
         COUNT(DISTINCT company)::BIGINT AS companies, COUNT(DISTINCT caller_id)::BIGINT AS callers
  FROM deals GROUP BY country
), overall AS (SELECT SUM(units) AS all_units FROM totals)
SELECT t.*,
       CASE WHEN o.all_units <> 0 AND t.units IS NOT NULL THEN sign(t.units) * sign(o.all_units)
            * CAST(((20000 * abs(t.units::HUGEINT) + abs(o.all_units::HUGEINT)) // (2 * abs(o.all_units::HUGEINT))) AS DOUBLE) / 100 END
         AS units_share_percent
FROM totals t, overall o
