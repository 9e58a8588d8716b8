WITH leads AS (
    SELECT time_control AS seconds, white_elo - black_elo AS lead, result = 2 AS won FROM games
), classed AS (
    SELECT CASE WHEN seconds < 30 THEN 'UltraBullet' WHEN seconds < 180 THEN 'Bullet' WHEN seconds < 600 THEN 'Blitz'
                WHEN seconds < 1800 THEN 'Rapid' WHEN seconds IS NOT NULL THEN 'Classical' ELSE 'Unknown' END AS speed,
           CASE WHEN lead < -200 THEN '< -200' WHEN lead <= -50 THEN '-200 to -50' WHEN lead <= 50 THEN '-50 to 50'
                WHEN lead <= 200 THEN '50 to 200' ELSE '> 200' END AS bucket,
           won
    FROM leads
)
SELECT speed, bucket, count(*) AS total_games,
       ((2000 * count_if(won) + count(*)) // (2 * count(*))) / 1000.0 AS white_win_rate
FROM classed GROUP BY ALL
