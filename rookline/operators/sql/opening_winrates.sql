WITH per AS (
    SELECT opening,
           count(*) AS total_games,
           count(*) FILTER (WHERE result = 2) AS white_wins,
           count(*) FILTER (WHERE result = 0) AS black_wins,
           count(*) FILTER (WHERE result = 1) AS draws
    FROM games
    GROUP BY opening
    HAVING count(*) > 100
)
SELECT opening, total_games, white_wins, black_wins, draws,
       ((2000 * white_wins + total_games) // (2 * total_games)) / 1000.0 AS white_win_rate
FROM per
ORDER BY white_win_rate DESC, opening ASC NULLS LAST
LIMIT 10
