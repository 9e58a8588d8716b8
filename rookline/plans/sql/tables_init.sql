SELECT 'datasets' AS table_name, count(*) AS row_count FROM datasets
UNION ALL
SELECT 'games', count(*) FROM games
