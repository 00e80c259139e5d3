WITH clean AS (
  SELECT country.id AS country_code, country.value AS country_name,
         CAST(regexp_extract(date, '^\s*([0-9]{4})\s*$', 1) AS INTEGER) AS year,
         CAST(trim(value) AS DOUBLE) AS value, indicator_name AS indicator
  FROM observations
  WHERE regexp_matches(date, '^\s*([0-9]{4})\s*$')
    AND regexp_matches(trim(value), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
)
SELECT country_code, country_name, year, (ROUND_EVEN((avg(value) FILTER (WHERE indicator = 'gdp_current_usd')) * 100.0, 0) / 100.0) AS gdp_current_usd, (ROUND_EVEN((avg(value) FILTER (WHERE indicator = 'gdp_per_capita_usd')) * 100.0, 0) / 100.0) AS gdp_per_capita_usd, (ROUND_EVEN((avg(value) FILTER (WHERE indicator = 'inflation_annual_pct')) * 100.0, 0) / 100.0) AS inflation_annual_pct, (ROUND_EVEN((avg(value) FILTER (WHERE indicator = 'unemployment_pct')) * 100.0, 0) / 100.0) AS unemployment_pct, (ROUND_EVEN((avg(value) FILTER (WHERE indicator = 'population_total')) * 100.0, 0) / 100.0) AS population_total FROM clean
WHERE country_code IS NOT NULL AND country_name IS NOT NULL AND indicator IN ('gdp_current_usd', 'gdp_per_capita_usd', 'inflation_annual_pct', 'unemployment_pct', 'population_total')
GROUP BY country_code, country_name, year
