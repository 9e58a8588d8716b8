SELECT result AS code, count(*) AS games,
       CASE result WHEN 0 THEN '0-1' WHEN 1 THEN '1/2-1/2' WHEN 2 THEN '1-0' ELSE CAST(result AS VARCHAR) END AS text
FROM games
GROUP BY result
