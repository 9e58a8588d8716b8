SELECT g.dataset_id, d.name, g.games
FROM (SELECT dataset_id, count(*) AS games FROM games GROUP BY dataset_id) g
LEFT JOIN datasets d ON d.id = g.dataset_id
