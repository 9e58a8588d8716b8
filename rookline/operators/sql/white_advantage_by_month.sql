WITH per AS (
    SELECT dataset_id, count(*) AS n,
           count(*) FILTER (WHERE result = 2) AS w, count(*) FILTER (WHERE result = 1) AS d,
           count(*) FILTER (WHERE result = 0) AS b
    FROM games GROUP BY dataset_id
)
SELECT ds.name, n AS total_games,
       ((2000 * w + n) // (2 * n)) / 1000.0 AS white_win_rate,
       ((2000 * d + n) // (2 * n)) / 1000.0 AS draw_rate,
       ((2000 * b + n) // (2 * n)) / 1000.0 AS black_win_rate
FROM per JOIN datasets ds ON ds.id = per.dataset_id
