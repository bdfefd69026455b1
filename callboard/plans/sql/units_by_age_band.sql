SELECT country,
       CASE WHEN age <= 0 OR age > 130 THEN 'impossible' WHEN age < 18 THEN 'under 18'
            WHEN age < 30 THEN '18-29' WHEN age < 45 THEN '30-44' WHEN age < 65 THEN '45-64'
            WHEN age IS NOT NULL THEN '65+' END AS age_band,
       count(*) AS sales, sum(quantity)::BIGINT AS units
FROM deals
GROUP BY ALL
