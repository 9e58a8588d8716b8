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
), d AS (
    SELECT dataset, coalesce(regexp_extract_all(split_part(pgn, chr(10) || chr(10), 1), '(?m)^\[UTCDate "(.*)"\]$', 1)[-1], regexp_extract_all(split_part(pgn, chr(10) || chr(10), 1), '(?m)^\[Date "(.*)"\]$', 1)[-1]) AS raw FROM records
), p AS (
    SELECT dataset,
           CASE WHEN regexp_full_match(raw, '[0-9]{4}\.[0-9]{2}\.[0-9]{2}')
                THEN CAST(try_strptime(raw, '%Y.%m.%d') AS DATE) END AS played,
           CAST(try_strptime(regexp_extract(dataset, '([0-9]{4}-[0-9]{2})$', 1) || '-01', '%Y-%m-%d') AS DATE)
               AS month
    FROM d
)
SELECT dataset, count(*) AS records,
       count(*) FILTER (WHERE played < month) AS late_records,
       count(*) FILTER (WHERE played IS NULL) AS undated_records,
       min(played) AS earliest, max(played) AS latest
FROM p GROUP BY dataset
