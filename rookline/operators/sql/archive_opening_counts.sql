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
)
SELECT opening, count(*) AS games
FROM raw
GROUP BY opening
ORDER BY games DESC, opening ASC NULLS LAST
LIMIT 10
