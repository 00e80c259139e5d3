SELECT 'economic_indicators' AS source, country_code AS code, CAST(count(*) AS BIGINT) AS n_rows FROM economic_indicators
WHERE country_code IS NOT NULL AND country_code NOT IN (SELECT area_code FROM areas) GROUP BY country_code
UNION ALL
SELECT 'observations', country.id, CAST(count(*) AS BIGINT) FROM observations
WHERE country.id IS NOT NULL AND country.id NOT IN (SELECT area_code FROM areas) GROUP BY country.id
UNION ALL
SELECT 'cohort_members', area_code, CAST(count(*) AS BIGINT) FROM cohort_members
WHERE area_code NOT IN (SELECT area_code FROM areas) GROUP BY area_code
