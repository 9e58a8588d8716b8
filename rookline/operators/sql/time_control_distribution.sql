WITH per AS (SELECT time_control, count(*) AS games FROM games GROUP BY time_control),
     t AS (SELECT count(*) AS total FROM games)
SELECT time_control, games, ((20000 * games + total) // (2 * total)) / 10000.0 AS share
FROM per, t
