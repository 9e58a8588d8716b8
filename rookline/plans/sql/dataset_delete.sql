WITH victim AS (SELECT id FROM datasets WHERE name = 'rated_standard_2022-06'),
stored AS (SELECT dataset_id, count(*) AS n FROM games GROUP BY dataset_id)
SELECT d.id, d.name, d.game_count, coalesce(s.n, 0) AS stored_games
FROM datasets d LEFT JOIN stored s ON s.dataset_id = d.id
WHERE d.id NOT IN (SELECT id FROM victim)
