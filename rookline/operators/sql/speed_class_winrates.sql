WITH s AS (
    SELECT CASE WHEN time_control IS NULL THEN 'Unknown'
                WHEN time_control < 30 THEN 'UltraBullet'
                WHEN time_control < 180 THEN 'Bullet'
                WHEN time_control < 600 THEN 'Blitz'
                WHEN time_control < 1800 THEN 'Rapid'
                ELSE 'Classical' END AS speed, result
    FROM games
), per AS (
    SELECT speed, count(*) AS n,
           count(*) FILTER (WHERE result = 2) AS w, count(*) FILTER (WHERE result = 1) AS d,
           count(*) FILTER (WHERE result = 0) AS b
    FROM s GROUP BY speed
)
SELECT speed, n AS total_games,
       ((2000 * w + n) // (2 * n)) / 1000.0 AS white_win_rate,
       ((2000 * d + n) // (2 * n)) / 1000.0 AS draw_rate,
       ((2000 * b + n) // (2 * n)) / 1000.0 AS black_win_rate
FROM per
