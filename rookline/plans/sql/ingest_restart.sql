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
present AS (SELECT DISTINCT regexp_replace(archive, '\.pgn\.zst$', '') AS name FROM pgn_lines),
stored AS (SELECT dataset_id, count(*) AS n FROM games GROUP BY dataset_id)
SELECT d.name,
       CASE WHEN d.game_count IS NULL AND d.name IN (SELECT name FROM present) THEN coalesce(p.n, 0)
            ELSE d.game_count END AS game_count,
       CASE WHEN d.game_count IS NULL AND d.name IN (SELECT name FROM present) THEN coalesce(p.n, 0)
            ELSE coalesce(s.n, 0) END AS stored_games
FROM datasets d LEFT JOIN stored s ON s.dataset_id = d.id LEFT JOIN per_archive p ON p.name = d.name
