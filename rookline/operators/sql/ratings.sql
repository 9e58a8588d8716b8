WITH s AS (
    SELECT sum(white_elo)::BIGINT AS sw, count(white_elo) AS nw,
           sum(black_elo)::BIGINT AS sb, count(black_elo) AS nb,
           min(least(white_elo, black_elo)) AS min_elo,
           max(greatest(white_elo, black_elo)) AS max_elo
    FROM games
)
SELECT CASE WHEN nw > 0 THEN sign(sw) * ((200 * abs(sw) + nw) // (2 * nw)) / 100.0 END AS avg_white_elo,
       CASE WHEN nb > 0 THEN sign(sb) * ((200 * abs(sb) + nb) // (2 * nb)) / 100.0 END AS avg_black_elo,
       min_elo, max_elo
FROM s
