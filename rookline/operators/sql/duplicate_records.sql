WITH recs AS (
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
), ranked AS (
    SELECT pgn, dataset, first_line_no,
           row_number() OVER (PARTITION BY pgn ORDER BY dataset, first_line_no) AS rk,
           count(*) OVER (PARTITION BY pgn) AS copies
    FROM recs
)
SELECT dataset, first_line_no, copies FROM ranked WHERE rk = 1 AND copies > 1
