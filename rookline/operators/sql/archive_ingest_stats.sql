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
), per_archive AS (SELECT dataset AS name, count(*) AS n FROM recs GROUP BY dataset),
lines AS (SELECT archive, count(DISTINCT line_no) AS lines FROM pgn_lines GROUP BY archive),
reg AS (SELECT name, bool_or(game_count IS NULL) AS corrupted FROM datasets GROUP BY name)
SELECT l.archive, regexp_replace(l.archive, '\.pgn\.zst$', '') AS dataset, l.lines,
       coalesce(p.n, 0) AS records, reg.name IS NOT NULL AS registered, coalesce(reg.corrupted, false) AS corrupted
FROM lines l
LEFT JOIN per_archive p ON p.name = regexp_replace(l.archive, '\.pgn\.zst$', '')
LEFT JOIN reg ON reg.name = regexp_replace(l.archive, '\.pgn\.zst$', '')
