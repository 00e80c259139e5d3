WITH raw AS (
  SELECT country_code, country_name, year,
         CASE WHEN isnan(gdp_current_usd) THEN NULL ELSE gdp_current_usd END AS gdp_current_usd, CASE WHEN isnan(gdp_per_capita_usd) THEN NULL ELSE gdp_per_capita_usd END AS gdp_per_capita_usd, CASE WHEN isnan(inflation_annual_pct) THEN NULL ELSE inflation_annual_pct END AS inflation_annual_pct,
         CASE WHEN isnan(unemployment_pct) THEN NULL ELSE unemployment_pct END AS unemployment_pct, CASE WHEN isnan(population_total) THEN NULL ELSE population_total END AS population_total
  FROM economic_indicators
),
bounded AS (
  SELECT initcap_name AS country, country_code, year,
         CAST(ROUND(CAST(printf('%.15g', (gdp)) AS DECIMAL(38,12)), 2) AS DOUBLE) AS gdp, CAST(ROUND(CAST(printf('%.15g', (gdp_per_capita)) AS DECIMAL(38,12)), 2) AS DOUBLE) AS gdp_per_capita, CAST(ROUND(CAST(printf('%.15g', (inflation)) AS DECIMAL(38,12)), 2) AS DOUBLE) AS inflation,
         CAST(ROUND(CAST(printf('%.15g', (unemployment_rate)) AS DECIMAL(38,12)), 2) AS DOUBLE) AS unemployment_rate, CAST(CAST(ROUND(CAST(printf('%.15g', (population)) AS DECIMAL(38,12)), 0) AS DOUBLE) AS BIGINT) AS population
  FROM (
    SELECT country_code, year, min(country_name) AS name,
           avg(gdp_current_usd) AS gdp, avg(gdp_per_capita_usd) AS gdp_per_capita,
           avg(inflation_annual_pct) AS inflation, avg(unemployment_pct) AS unemployment_rate,
           avg(population_total) AS population
    FROM (SELECT DISTINCT * FROM raw
          WHERE country_code IS NOT NULL AND gdp_current_usd IS NOT NULL AND year BETWEEN 2000 AND 2023)
    GROUP BY country_code, year
  ) a, LATERAL (
    SELECT CASE WHEN name IS NULL THEN NULL ELSE
      list_aggregate(list_transform(string_split(name, ' '),
        lambda w: upper(left(w, 1)) || lower(substr(w, 2))), 'string_agg', ' ') END AS initcap_name
  ) t
)
SELECT * FROM bounded
