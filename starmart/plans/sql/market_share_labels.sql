shares AS (
    SELECT day AS month,
           CAST(sum(lives) FILTER (WHERE carrier_id = '312827') AS DOUBLE) / CAST(sum(lives) AS DOUBLE) AS market_share
    FROM enrollment_rows GROUP BY ALL
),
group_shares AS (
    SELECT day AS month,
           CASE WHEN sum(lives) FILTER (WHERE carrier_group = 'Grupo') = 0 THEN NULL
                ELSE CAST(sum(lives) FILTER (WHERE carrier_id = '312827') AS DOUBLE)
                     / CAST(sum(lives) FILTER (WHERE carrier_group = 'Grupo') AS DOUBLE) END AS group_share
    FROM enrollment_rows GROUP BY ALL
)
SELECT s.month,
       CASE WHEN s.market_share IS NOT NULL THEN printf('%.2f%%', s.market_share * 100) END AS market_share_label,
       CASE WHEN g.group_share IS NOT NULL THEN format('{:,.2f}%', g.group_share * 100) END AS group_share_label
FROM shares s JOIN group_shares g USING (month)
