WITH stored AS (SELECT dataset_id, count(*) AS stored_games FROM games GROUP BY dataset_id)
SELECT coalesce(d.id, s.dataset_id) AS dataset_id, d.name, d.game_count,
       coalesce(s.stored_games, 0) AS stored_games,
       CASE WHEN d.id IS NULL THEN 'orphan'
            WHEN d.game_count IS NULL THEN 'corrupted'
            WHEN d.game_count = coalesce(s.stored_games, 0) THEN 'ok'
            ELSE 'mismatch' END AS status
FROM datasets d FULL OUTER JOIN stored s ON d.id = s.dataset_id
