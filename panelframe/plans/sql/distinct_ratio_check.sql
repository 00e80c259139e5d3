SELECT CAST(count(country_code) AS BIGINT) AS n_values, CAST(count(DISTINCT country_code) AS BIGINT) AS n_distinct,
  count(DISTINCT country_code)::DOUBLE / NULLIF(count(country_code), 0) AS ratio,
  CASE WHEN count(DISTINCT country_code)::DOUBLE / NULLIF(count(country_code), 0) BETWEEN 0.03 AND 0.15 THEN 'pass' ELSE 'warn' END AS status
FROM economic_indicators
