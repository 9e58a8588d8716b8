SELECT coalesce(sum(game_count), 0)::BIGINT AS total_games FROM datasets
