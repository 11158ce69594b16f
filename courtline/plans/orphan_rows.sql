-- Child rows whose parent reference matches no parent id.
SELECT 'teams' AS table_name, id, conference_id AS parent_id FROM teams
  WHERE conference_id IS NOT NULL AND conference_id NOT IN (SELECT id FROM conferences WHERE id IS NOT NULL)
UNION ALL
SELECT 'players', id, team_id FROM players
  WHERE team_id IS NOT NULL AND team_id NOT IN (SELECT id FROM teams WHERE id IS NOT NULL)
UNION ALL
SELECT 'player_season_stats', id, player_id FROM player_season_stats
  WHERE player_id IS NOT NULL AND player_id NOT IN (SELECT id FROM players WHERE id IS NOT NULL)
