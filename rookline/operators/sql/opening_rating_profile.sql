WITH s AS (
    SELECT opening, count(*) AS total_games,
           sum(white_elo)::BIGINT AS sw, count(white_elo) AS nw,
           sum(black_elo)::BIGINT AS sb, count(black_elo) AS nb,
           sum(CASE WHEN white_elo IS NOT NULL AND black_elo IS NOT NULL THEN white_elo - black_elo END)::BIGINT AS sd,
           count(*) FILTER (WHERE white_elo IS NOT NULL AND black_elo IS NOT NULL) AS nd
    FROM games GROUP BY opening HAVING count(*) > 100
)
SELECT opening, total_games,
       CASE WHEN nw > 0 THEN sign(sw) * ((200 * abs(sw) + nw) // (2 * nw)) / 100.0 END AS avg_white_elo,
       CASE WHEN nb > 0 THEN sign(sb) * ((200 * abs(sb) + nb) // (2 * nb)) / 100.0 END AS avg_black_elo,
       CASE WHEN nd > 0 THEN sign(sd) * ((200 * abs(sd) + nd) // (2 * nd)) / 100.0 END AS avg_diff
FROM s
