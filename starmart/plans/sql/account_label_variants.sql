labels AS (
    SELECT account_code,
           count(DISTINCT coalesce(array_to_string(list_transform(string_split(lower(trim(description)), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' '), chr(0) || 'null')) AS descriptions
    FROM stage_ledger
    WHERE starts_with(account_code, '3') OR starts_with(account_code, '4')
    GROUP BY account_code
)
SELECT l.account_code, CAST(l.descriptions AS BIGINT) AS descriptions,
       CAST((SELECT count(*) FROM dim_account a WHERE a.account_code = l.account_code) AS BIGINT)
           AS dimension_rows
FROM labels l
WHERE l.descriptions >= 2
