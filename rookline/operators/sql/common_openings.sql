SELECT opening, count(*) AS games
FROM games
GROUP BY opening
ORDER BY games DESC, opening ASC NULLS LAST
LIMIT 10
