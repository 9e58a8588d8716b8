WITH per AS (
    SELECT CASE WHEN eco BETWEEN 0 AND 499
                THEN substr('ABCDE', eco // 100 + 1, 1) || lpad(CAST(eco % 100 AS VARCHAR), 2, '0') END AS code,
           count(*) AS games
    FROM games GROUP BY 1
), t AS (SELECT count(*) AS total FROM games)
SELECT code, games, ((20000 * games + total) // (2 * total)) / 10000.0 AS share FROM per, t
