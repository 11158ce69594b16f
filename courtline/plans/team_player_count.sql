-- Player rows per team id.
SELECT team_id, COUNT(*)::BIGINT AS player_count FROM players GROUP BY team_id
