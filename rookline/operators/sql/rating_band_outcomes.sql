WITH per AS (
    SELECT CAST(floor((white_elo + black_elo) / 400.0) * 200 AS INTEGER) AS band_start, count(*) AS n,
           count(*) FILTER (WHERE result = 2) AS w, count(*) FILTER (WHERE result = 1) AS d,
           count(*) FILTER (WHERE result = 0) AS b
    FROM games WHERE white_elo IS NOT NULL AND black_elo IS NOT NULL GROUP BY 1
)
SELECT band_start, n AS total_games,
       ((2000 * w + n) // (2 * n)) / 1000.0 AS white_win_rate,
       ((2000 * d + n) // (2 * n)) / 1000.0 AS draw_rate,
       ((2000 * b + n) // (2 * n)) / 1000.0 AS black_win_rate
FROM per
