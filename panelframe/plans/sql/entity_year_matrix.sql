WITH raw AS (
  SELECT country_code, country_name, year,
         CASE WHEN isnan(gdp_current_usd) THEN NULL ELSE gdp_current_usd END AS gdp_current_usd, CASE WHEN isnan(gdp_per_capita_usd) THEN NULL ELSE gdp_per_capita_usd END AS gdp_per_capita_usd, CASE WHEN isnan(inflation_annual_pct) THEN NULL ELSE inflation_annual_pct END AS inflation_annual_pct,
         CASE WHEN isnan(unemployment_pct) THEN NULL ELSE unemployment_pct END AS unemployment_pct, CASE WHEN isnan(population_total) THEN NULL ELSE population_total END AS population_total
  FROM economic_indicators
),
staged AS (
  SELECT country_code, min(country_name) AS country_name, year,
         avg(gdp_current_usd) AS gdp_usd, avg(gdp_per_capita_usd) AS gdp_per_capita_usd,
         avg(inflation_annual_pct) AS inflation_pct, avg(unemployment_pct) AS unemployment_pct,
         avg(population_total) AS population
  FROM (SELECT DISTINCT * FROM raw
        WHERE country_code IS NOT NULL AND year IS NOT NULL AND gdp_current_usd IS NOT NULL)
  GROUP BY country_code, year
)
SELECT country_code, avg(gdp_per_capita_usd) FILTER (WHERE year = 2000) AS y2000, avg(gdp_per_capita_usd) FILTER (WHERE year = 2001) AS y2001, avg(gdp_per_capita_usd) FILTER (WHERE year = 2002) AS y2002, avg(gdp_per_capita_usd) FILTER (WHERE year = 2003) AS y2003, avg(gdp_per_capita_usd) FILTER (WHERE year = 2004) AS y2004, avg(gdp_per_capita_usd) FILTER (WHERE year = 2005) AS y2005, avg(gdp_per_capita_usd) FILTER (WHERE year = 2006) AS y2006, avg(gdp_per_capita_usd) FILTER (WHERE year = 2007) AS y2007, avg(gdp_per_capita_usd) FILTER (WHERE year = 2008) AS y2008, avg(gdp_per_capita_usd) FILTER (WHERE year = 2009) AS y2009, avg(gdp_per_capita_usd) FILTER (WHERE year = 2010) AS y2010, avg(gdp_per_capita_usd) FILTER (WHERE year = 2011) AS y2011, avg(gdp_per_capita_usd) FILTER (WHERE year = 2012) AS y2012, avg(gdp_per_capita_usd) FILTER (WHERE year = 2013) AS y2013, avg(gdp_per_capita_usd) FILTER (WHERE year = 2014) AS y2014, avg(gdp_per_capita_usd) FILTER (WHERE year = 2015) AS y2015, avg(gdp_per_capita_usd) FILTER (WHERE year = 2016) AS y2016, avg(gdp_per_capita_usd) FILTER (WHERE year = 2017) AS y2017, avg(gdp_per_capita_usd) FILTER (WHERE year = 2018) AS y2018, avg(gdp_per_capita_usd) FILTER (WHERE year = 2019) AS y2019, avg(gdp_per_capita_usd) FILTER (WHERE year = 2020) AS y2020, avg(gdp_per_capita_usd) FILTER (WHERE year = 2021) AS y2021, avg(gdp_per_capita_usd) FILTER (WHERE year = 2022) AS y2022, avg(gdp_per_capita_usd) FILTER (WHERE year = 2023) AS y2023 FROM staged GROUP BY country_code
