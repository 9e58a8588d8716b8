SELECT CASE WHEN nw > 0 THEN SIGN(sw) * CAST((200 * ABS(sw) + nw) DIV (2 * nw) AS DOUBLE) / 100 END AS avg_white_elo,
       CASE WHEN nb > 0 THEN SIGN(sb) * CAST((200 * ABS(sb) + nb) DIV (2 * nb) AS DOUBLE) / 100 END AS avg_black_elo,
       min_elo, max_elo
FROM (
    SELECT SUM(CAST(white_elo AS BIGINT)) AS sw, COUNT(white_elo) AS nw,
           SUM(CAST(black_elo AS BIGINT)) AS sb, COUNT(black_elo) AS nb,
           MIN(LEAST(white_elo, black_elo)) AS min_elo,
           MAX(GREATEST(white_elo, black_elo)) AS max_elo
    FROM games
)
