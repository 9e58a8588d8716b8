SELECT id, result, white_elo, black_elo, eco, time_control FROM games
WHERE result IS NOT NULL AND white_elo IS NOT NULL AND black_elo IS NOT NULL AND eco IS NOT NULL
  AND time_control IS NOT NULL
