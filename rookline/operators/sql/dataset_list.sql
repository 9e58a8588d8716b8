SELECT name,
       CASE WHEN game_count IS NULL THEN 'corrupted' ELSE CAST(game_count AS VARCHAR) || ' games' END AS games,
       coalesce(strftime(ingested_at, '%Y-%m-%d %H:%M'), 'corrupted') AS ingested
FROM datasets
ORDER BY name DESC
