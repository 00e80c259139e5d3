SELECT country_code, year, CAST(sum(c) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_distinct
FROM (SELECT *, count(*) AS c FROM economic_indicators WHERE country_code IS NOT NULL AND year IS NOT NULL GROUP BY ALL)
GROUP BY country_code, year HAVING sum(c) > 1
