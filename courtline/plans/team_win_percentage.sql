-- Per team: conference, wins, losses and wins over games (NULL with no games).
SELECT id AS team_id, team_name, conference_id, regular_season_wins, regular_season_losses,
  CASE WHEN regular_season_wins + regular_season_losses <> 0
       THEN regular_season_wins::DOUBLE / (regular_season_wins + regular_season_losses) END AS win_percentage
FROM teams
