SELECT time_control AS seconds, count(*) AS games,
       CASE WHEN time_control IS NULL THEN 'Unknown'
            WHEN time_control < 30 THEN 'UltraBullet'
            WHEN time_control < 180 THEN 'Bullet'
            WHEN time_control < 600 THEN 'Blitz'
            WHEN time_control < 1800 THEN 'Rapid'
            ELSE 'Classical' END AS speed
FROM games
GROUP BY time_control
