-- Rows published to each of the four declared feature tables.
SELECT 'team_win_percentage_features' AS table_name, COUNT(*)::BIGINT AS row_count FROM (
SELECT id AS team_id, team_name, conference_id, regular_season_wins, regular_season_losses,
  CASE WHEN regular_season_wins + regular_season_losses <> 0
       THEN regular_season_wins::DOUBLE / (regular_season_wins + regular_season_losses) END AS win_percentage
FROM teams
) AS q0
UNION ALL
SELECT 'team_player_count_features' AS table_name, COUNT(*)::BIGINT AS row_count FROM (
SELECT team_id, COUNT(*)::BIGINT AS player_count FROM players GROUP BY team_id
) AS q1
UNION ALL
SELECT 'conference_team_count_features' AS table_name, COUNT(*)::BIGINT AS row_count FROM (
SELECT conference_id, COUNT(*)::BIGINT AS team_count FROM teams GROUP BY conference_id
) AS q2
UNION ALL
SELECT 'conference_win_rate_features' AS table_name, COUNT(*)::BIGINT AS row_count FROM (
SELECT conference_id, SUM(regular_season_wins)::BIGINT AS total_wins, SUM(regular_season_losses)::BIGINT AS total_losses,
  CASE WHEN SUM(regular_season_wins) + SUM(regular_season_losses) <> 0
       THEN SUM(regular_season_wins)::DOUBLE / (SUM(regular_season_wins) + SUM(regular_season_losses)) END AS conference_win_percentage
FROM teams GROUP BY conference_id
) AS q3
