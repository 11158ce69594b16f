-- Primary and natural keys of the source tables held by more than one row.
SELECT 'conferences' AS table_name, 'id' AS key_columns, CAST(id AS VARCHAR) AS key_value, COUNT(*)::BIGINT AS row_count FROM conferences GROUP BY id HAVING COUNT(*) > 1
UNION ALL SELECT 'conferences', 'conference_name', COALESCE(conference_name, 'NULL'), COUNT(*) FROM conferences GROUP BY conference_name HAVING COUNT(*) > 1
UNION ALL SELECT 'teams', 'id', CAST(id AS VARCHAR), COUNT(*) FROM teams GROUP BY id HAVING COUNT(*) > 1
UNION ALL SELECT 'teams', 'team_name', COALESCE(team_name, 'NULL'), COUNT(*) FROM teams GROUP BY team_name HAVING COUNT(*) > 1
UNION ALL SELECT 'players', 'id', CAST(id AS VARCHAR), COUNT(*) FROM players GROUP BY id HAVING COUNT(*) > 1
UNION ALL SELECT 'players', 'player_name,team_id', COALESCE(player_name, 'NULL') || '|' || COALESCE(CAST(team_id AS VARCHAR), 'NULL'), COUNT(*)
  FROM players GROUP BY player_name, team_id HAVING COUNT(*) > 1
UNION ALL SELECT 'player_season_stats', 'id', CAST(id AS VARCHAR), COUNT(*) FROM player_season_stats GROUP BY id HAVING COUNT(*) > 1
UNION ALL SELECT 'player_season_stats', 'player_id,season_year', COALESCE(CAST(player_id AS VARCHAR), 'NULL') || '|' || COALESCE(CAST(season_year AS VARCHAR), 'NULL'), COUNT(*)
  FROM player_season_stats GROUP BY player_id, season_year HAVING COUNT(*) > 1
