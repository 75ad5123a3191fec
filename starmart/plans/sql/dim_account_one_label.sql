one_label AS (
    SELECT account_code, min(description) AS description FROM account_base GROUP BY account_code
),
one_label_levels AS (
    SELECT b.account_code, b.description,
           CASE WHEN starts_with(b.account_code, '3') THEN 'Receita' ELSE 'Despesa' END AS account_type,
           CASE WHEN starts_with(b.account_code, '31') THEN 'Receita de Contraprestação'
                WHEN starts_with(b.account_code, '41') THEN 'Despesa Assistencial'
                ELSE 'Outras Contas' END AS account_group,
           l1.description AS level_1, l2.description AS level_2,
           l3.description AS level_3, l4.description AS level_4
    FROM one_label b
    LEFT JOIN one_label l1 ON l1.account_code = left(b.account_code, 1)
    LEFT JOIN one_label l2 ON l2.account_code = left(b.account_code, 2)
    LEFT JOIN one_label l3 ON l3.account_code = left(b.account_code, 3)
    LEFT JOIN one_label l4 ON l4.account_code = left(b.account_code, 4)
)
SELECT row_number() OVER (ORDER BY account_code) AS account_sk, * FROM one_label_levels
