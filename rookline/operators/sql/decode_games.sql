SELECT id,
       CASE result WHEN 0 THEN '0-1' WHEN 1 THEN '1/2-1/2' WHEN 2 THEN '1-0' ELSE CAST(result AS VARCHAR) END AS result,
       CAST(white_elo AS VARCHAR) AS white_elo,
       CAST(black_elo AS VARCHAR) AS black_elo,
       CASE WHEN eco BETWEEN 0 AND 499
            THEN substr('ABCDE', eco // 100 + 1, 1) || lpad(CAST(eco % 100 AS VARCHAR), 2, '0') END AS eco,
       opening,
       CASE WHEN time_control IS NULL THEN 'Unknown'
            WHEN time_control < 30 THEN 'UltraBullet'
            WHEN time_control < 180 THEN 'Bullet'
            WHEN time_control < 600 THEN 'Blitz'
            WHEN time_control < 1800 THEN 'Rapid'
            ELSE 'Classical' END AS time_control,
       dataset_id
FROM games
