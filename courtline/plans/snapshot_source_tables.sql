-- Rows and id range of each copied source table.
SELECT 'conferences' AS table_name, COUNT(*)::BIGINT AS row_count, MIN(id) AS min_id, MAX(id) AS max_id FROM conferences
UNION ALL SELECT 'teams', COUNT(*), MIN(id), MAX(id) FROM teams
UNION ALL SELECT 'players', COUNT(*), MIN(id), MAX(id) FROM players
UNION ALL SELECT 'player_season_stats', COUNT(*), MIN(id), MAX(id) FROM player_season_stats
