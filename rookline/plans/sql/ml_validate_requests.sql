WITH p AS (
    SELECT *, string_split(time_control, '+') AS parts FROM prediction_requests
), s AS (
    SELECT *, regexp_replace(parts[1], '^\s+|\s+$', '', 'g') AS b, regexp_replace(parts[2], '^\s+|\s+$', '', 'g') AS i
    FROM p
), n AS (
    SELECT request_id, white_elo, black_elo,
           CASE WHEN length(eco) = 3 AND regexp_full_match(eco, '[A-Ea-e][0-9][0-9]')
                THEN CAST((ascii(upper(substr(eco, 1, 1))) - 65) * 100 + CAST(substr(eco, 2, 2) AS INTEGER) AS SMALLINT)
           END AS eco_code,
           CASE WHEN regexp_full_match(b, '[+-]?[0-9]+') THEN TRY_CAST(b AS BIGINT) END AS base,
           CASE WHEN len(parts) < 2 THEN 0 WHEN regexp_full_match(i, '[+-]?[0-9]+') THEN TRY_CAST(i AS BIGINT) END AS inc
    FROM s
), t AS (
    SELECT request_id, white_elo, black_elo, eco_code,
           CASE WHEN base + 40 * inc BETWEEN -2147483648 AND 2147483647 THEN CAST(base + 40 * inc AS INTEGER) END
               AS time_control_seconds
    FROM n
)
SELECT *, CASE WHEN eco_code IS NULL THEN 'bad eco' WHEN time_control_seconds IS NULL THEN 'bad time control'
               WHEN white_elo IS NULL OR black_elo IS NULL THEN 'missing rating' END AS error
FROM t
