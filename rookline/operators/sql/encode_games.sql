WITH raw AS (
WITH records AS (
WITH l AS (
    SELECT DISTINCT archive, line_no,
           CASE WHEN ends_with(line, chr(13)) THEN line[:-2] ELSE line END AS line
    FROM pgn_lines
), s AS (
    SELECT *, max(CASE WHEN starts_with(line, '[Event ') THEN line_no END)
                  OVER (PARTITION BY archive ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rs
    FROM l
), g AS (
    SELECT archive, rs, min(line_no) AS fl, string_agg(line, chr(10) ORDER BY line_no) AS t
    FROM s GROUP BY archive, rs
)
SELECT * FROM (
    SELECT regexp_replace(archive, '\.pgn\.zst$', '') AS dataset, fl AS first_line_no,
           regexp_replace(t, '^\s+|\s+$', '', 'g') AS pgn
    FROM g
) WHERE pgn <> ''
)
SELECT dataset, first_line_no,
       regexp_extract_all(split_part(pgn, chr(10) || chr(10), 1), '(?m)^\[Result "(.*)"\]$', 1)[-1] AS result,
       regexp_extract_all(split_part(pgn, chr(10) || chr(10), 1), '(?m)^\[WhiteElo "(.*)"\]$', 1)[-1] AS white_elo,
       regexp_extract_all(split_part(pgn, chr(10) || chr(10), 1), '(?m)^\[BlackElo "(.*)"\]$', 1)[-1] AS black_elo,
       regexp_extract_all(split_part(pgn, chr(10) || chr(10), 1), '(?m)^\[ECO "(.*)"\]$', 1)[-1] AS eco,
       regexp_extract_all(split_part(pgn, chr(10) || chr(10), 1), '(?m)^\[Opening "(.*)"\]$', 1)[-1] AS opening,
       regexp_extract_all(split_part(pgn, chr(10) || chr(10), 1), '(?m)^\[TimeControl "(.*)"\]$', 1)[-1] AS time_control
FROM records
), parts AS (
    SELECT *, string_split(time_control, '+') AS tc_parts FROM raw
), tc AS (
    SELECT *,
           CASE WHEN regexp_full_match(regexp_replace(tc_parts[1], '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
                THEN TRY_CAST(regexp_replace(tc_parts[1], '^\s+|\s+$', '', 'g') AS BIGINT) END AS tc_base,
           CASE WHEN len(tc_parts) < 2 THEN 0
                WHEN regexp_full_match(regexp_replace(tc_parts[2], '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
                THEN TRY_CAST(regexp_replace(tc_parts[2], '^\s+|\s+$', '', 'g') AS BIGINT) END AS tc_inc
    FROM parts
)
SELECT dataset, first_line_no,
       CAST(CASE result WHEN '0-1' THEN 0 WHEN '1/2-1/2' THEN 1 WHEN '1-0' THEN 2 END AS SMALLINT) AS result,
       CASE WHEN regexp_full_match(regexp_replace(white_elo, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(white_elo, '^\s+|\s+$', '', 'g') AS INTEGER) END AS white_elo,
       CASE WHEN regexp_full_match(regexp_replace(black_elo, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(black_elo, '^\s+|\s+$', '', 'g') AS INTEGER) END AS black_elo,
       CASE WHEN length(eco) = 3 AND regexp_full_match(eco, '[A-Ea-e][0-9][0-9]')
            THEN CAST((ascii(upper(substr(eco, 1, 1))) - 65) * 100 + CAST(substr(eco, 2, 2) AS INTEGER) AS SMALLINT)
       END AS eco,
       opening,
       CASE WHEN tc_base + 40 * tc_inc BETWEEN -2147483648 AND 2147483647
            THEN CAST(tc_base + 40 * tc_inc AS INTEGER) END AS time_control
FROM tc
