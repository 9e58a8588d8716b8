SELECT name AS dataset, opening, count(*) AS total_games,
       count(*) FILTER (WHERE result = 2) AS white_wins,
       count(*) FILTER (WHERE result = 0) AS black_wins,
       count(*) FILTER (WHERE result = 1) AS draws,
       ((2000 * count(*) FILTER (WHERE result = 2) + count(*)) // (2 * count(*))) / 1000.0 AS white_win_rate
FROM games JOIN datasets ON datasets.id = games.dataset_id
GROUP BY name, opening HAVING count(*) > 100
