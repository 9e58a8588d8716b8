WITH p AS (
    SELECT time_control AS raw, string_split(time_control, '+') AS parts FROM prediction_requests
), s AS (
    SELECT raw, len(parts) AS n_parts,
           regexp_replace(parts[1], '^\s+|\s+$', '', 'g') AS b,
           regexp_replace(parts[2], '^\s+|\s+$', '', 'g') AS i
    FROM p
), n AS (
    SELECT raw,
           CASE WHEN regexp_full_match(b, '[+-]?[0-9]+') THEN TRY_CAST(b AS BIGINT) END AS base,
           CASE WHEN n_parts < 2 THEN 0
                WHEN regexp_full_match(i, '[+-]?[0-9]+') THEN TRY_CAST(i AS BIGINT) END AS inc
    FROM s
)
SELECT raw, count(*) AS requests,
       any_value(CASE WHEN base + 40 * inc BETWEEN -2147483648 AND 2147483647
                      THEN CAST(base + 40 * inc AS INTEGER) END) AS code
FROM n
GROUP BY raw
