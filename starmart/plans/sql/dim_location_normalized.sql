SELECT row_number() OVER (ORDER BY state, city NULLS LAST) AS location_sk, state, city,
       coalesce(region, 'Desconhecido') AS region
FROM (SELECT DISTINCT state, title_case(city) AS city FROM location_pairs WHERE state IS NOT NULL)
LEFT JOIN regions USING (state)
