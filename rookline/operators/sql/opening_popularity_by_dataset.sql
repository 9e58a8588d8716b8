WITH per AS (
    SELECT name, opening, count(*) AS games, sum(count(*)) OVER (PARTITION BY name) AS n
    FROM games JOIN datasets ON datasets.id = games.dataset_id GROUP BY name, opening
)
SELECT name, CAST(row_number() OVER (PARTITION BY name ORDER BY games DESC, opening ASC NULLS LAST) AS INTEGER) AS rank,
       opening, games, CAST((20000 * games + n) // (2 * n) AS BIGINT) / 10000.0 AS share
FROM per QUALIFY rank <= 10
