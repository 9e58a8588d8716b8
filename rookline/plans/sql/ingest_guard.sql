WITH archives AS (SELECT DISTINCT archive FROM pgn_lines),
r AS (
    SELECT request_id, month,
           CASE WHEN month IS NULL THEN NULL WHEN month = 'example' THEN 'example_games'
                ELSE 'rated_standard_' || month END AS dataset
    FROM ingest_requests
)
SELECT request_id, month, dataset,
       CASE WHEN dataset IS NULL OR dataset || '.pgn.zst' NOT IN (SELECT archive FROM archives) THEN 'missing'
            WHEN dataset IN (SELECT name FROM datasets) THEN 'registered'
            ELSE 'accepted' END AS decision
FROM r
