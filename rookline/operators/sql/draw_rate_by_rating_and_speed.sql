SELECT CASE WHEN time_control < 30 THEN 'UltraBullet' WHEN time_control < 180 THEN 'Bullet' WHEN time_control < 600 THEN 'Blitz'
            WHEN time_control < 1800 THEN 'Rapid' WHEN time_control IS NOT NULL THEN 'Classical' ELSE 'Unknown' END AS speed,
       CAST(floor((white_elo + black_elo) / 400.0) * 200 AS INTEGER) AS band_start,
       count(*) AS total_games, count(*) FILTER (WHERE result = 1) AS draws,
       ((2000 * count(*) FILTER (WHERE result = 1) + count(*)) // (2 * count(*))) / 1000.0 AS draw_rate
FROM games WHERE white_elo IS NOT NULL AND black_elo IS NOT NULL GROUP BY ALL
