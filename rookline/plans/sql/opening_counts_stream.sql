SELECT opening, count(*) AS games FROM games GROUP BY opening
