SELECT state, array_to_string(list_transform(string_split(lower(trim(city)), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS normalized_city,
       CAST(count(DISTINCT city) AS BIGINT) AS spellings
FROM dim_location
WHERE city IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT city) >= 2
