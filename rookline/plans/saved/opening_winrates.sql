SELECT opening, total_games, white_wins, black_wins, draws,
       CAST((2000 * white_wins + total_games) DIV (2 * total_games) AS DOUBLE) / 1000 AS white_win_rate
FROM (
    SELECT opening,
           COUNT(*) AS total_games,
           COUNT_IF(result = 2) AS white_wins,
           COUNT_IF(result = 0) AS black_wins,
           COUNT_IF(result = 1) AS draws
    FROM games
    GROUP BY opening
    HAVING COUNT(*) > 100
)
ORDER BY white_win_rate DESC, opening ASC NULLS LAST
LIMIT 10
