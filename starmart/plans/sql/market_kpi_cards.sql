totals AS (
    SELECT sum(lives) AS total, sum(lives) FILTER (WHERE carrier_group = 'Grupo') AS grp,
           sum(lives) FILTER (WHERE carrier_id = '312827') AS focal,
           sum(lives) FILTER (WHERE state = 'CE') AS in_state
    FROM enrollment_rows
)
SELECT CAST(total AS BIGINT) AS total_lives,
       CASE WHEN grp IS NULL OR coalesce(total, 0) = 0 THEN NULL ELSE CAST(grp AS DOUBLE) / total END AS group_share,
       CASE WHEN focal IS NULL OR coalesce(total, 0) = 0 THEN NULL ELSE CAST(focal AS DOUBLE) / total END AS market_share,
       CASE WHEN focal IS NULL OR coalesce(grp, 0) = 0 THEN NULL ELSE CAST(focal AS DOUBLE) / grp END AS share_within_group,
       CASE WHEN focal IS NULL OR coalesce(in_state, 0) = 0 THEN NULL ELSE CAST(focal AS DOUBLE) / in_state END AS share_within_state
FROM totals
