WITH r AS (
    SELECT white_elo::DOUBLE AS w, black_elo::DOUBLE AS b, ln(1 + time_control::DOUBLE) AS t FROM games
    WHERE result IS NOT NULL AND white_elo IS NOT NULL AND black_elo IS NOT NULL AND eco IS NOT NULL
      AND time_control IS NOT NULL
)
SELECT 'white_elo' AS feature, avg(w) AS mean, CASE WHEN stddev_pop(w) = 0 THEN 1.0 ELSE stddev_pop(w) END AS scale FROM r
UNION ALL SELECT 'black_elo', avg(b), CASE WHEN stddev_pop(b) = 0 THEN 1.0 ELSE stddev_pop(b) END FROM r
UNION ALL SELECT 'time_control', avg(t), CASE WHEN stddev_pop(t) = 0 THEN 1.0 ELSE stddev_pop(t) END FROM r
