SELECT eco AS code, count(*) AS games,
       CASE WHEN eco BETWEEN 0 AND 499
            THEN substr('ABCDE', eco // 100 + 1, 1) || lpad(CAST(eco % 100 AS VARCHAR), 2, '0') END AS text
FROM games
GROUP BY eco
