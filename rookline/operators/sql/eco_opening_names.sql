WITH pairs AS (
    SELECT eco, opening, count(*) AS n FROM games WHERE eco IS NOT NULL GROUP BY eco, opening
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY eco ORDER BY (opening IS NULL), n DESC, opening) AS rk FROM pairs
)
SELECT eco, sum(n)::BIGINT AS games, count(opening) AS names,
       max(CASE WHEN rk = 1 THEN opening END) AS top_opening
FROM ranked
GROUP BY eco
