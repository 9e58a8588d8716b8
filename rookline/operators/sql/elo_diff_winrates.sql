-- White's share of wins by how much higher or lower rated White is than Black.
SELECT CASE WHEN lead < -200 THEN '< -200'
            WHEN lead <= -50 THEN '-200 to -50'
            WHEN lead <= 50 THEN '-50 to 50'
            WHEN lead <= 200 THEN '50 to 200'
            ELSE '> 200' END AS bucket,
       count(*) AS total_games,
       ((2000 * count(*) FILTER (WHERE result = 2) + count(*)) // (2 * count(*))) / 1000.0 AS white_win_rate
FROM (SELECT white_elo - black_elo AS lead, result FROM games) AS leads
GROUP BY bucket
ORDER BY bucket
