WITH stored AS (SELECT dataset_id, count(*) AS n FROM games GROUP BY dataset_id)
SELECT d.id, d.name, d.ingested_at,
       CASE WHEN d.name = 'rated_standard_2023-12' THEN coalesce(s.n, 0) ELSE d.game_count END AS game_count
FROM datasets d LEFT JOIN stored s ON s.dataset_id = d.id
