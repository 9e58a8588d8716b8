WITH leaders AS (
    SELECT opening, row_number() OVER (ORDER BY count(*) DESC, opening ASC NULLS LAST) AS rank
    FROM games GROUP BY opening QUALIFY rank <= 10
), named AS (
    SELECT name, opening FROM games JOIN datasets ON datasets.id = games.dataset_id
), totals AS (
    SELECT name, count(*) AS n FROM named GROUP BY name
)
SELECT t.name, CAST(rank AS INTEGER) AS rank, l.opening, count(g.found) AS games,
       ((20000 * count(g.found) + n) // (2 * n)) / 10000.0 AS share
FROM totals t CROSS JOIN leaders l
LEFT JOIN (SELECT *, 1 AS found FROM named) g ON g.name IS NOT DISTINCT FROM t.name AND g.opening IS NOT DISTINCT FROM l.opening
GROUP BY t.name, rank, l.opening, n
