SELECT count(*) AS count FROM games
