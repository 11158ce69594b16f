-- One row per player-season with derived totals, guarded ratios, per-game values and flags.
WITH base AS (
  SELECT p.id AS player_id, p.player_name, p.team_id, p.position, p.class_year, p.height_inches,
         s.season_year, s.minutes_played, s.two_point_attempts, s.two_point_made, s.three_point_attempts,
         s.three_point_made, s.free_throw_attempts, s.free_throw_made, s.total_assists, s.offensive_rebounds,
         s.defensive_rebounds, s.steals, s.blocks, s.total_defensive_fouls, s.total_offensive_fouls, s.total_turnovers,
         CAST(2 * s.two_point_made + 3 * s.three_point_made + s.free_throw_made AS INTEGER) AS total_points,
         CAST(s.offensive_rebounds + s.defensive_rebounds AS INTEGER) AS total_rebounds,
         CAST(s.two_point_attempts + s.three_point_attempts AS INTEGER) AS total_field_goal_attempts,
         CAST(s.two_point_made + s.three_point_made AS INTEGER) AS total_field_goals_made,
         CAST(GREATEST(1, FLOOR(s.minutes_played / 25.0)) AS BIGINT) AS estimated_games_played
  FROM players p JOIN player_season_stats s ON p.id = s.player_id
), derived AS (
  SELECT *,
    CASE WHEN two_point_attempts > 0 THEN two_point_made::DOUBLE / two_point_attempts END AS two_point_percentage,
    CASE WHEN three_point_attempts > 0 THEN three_point_made::DOUBLE / three_point_attempts END AS three_point_percentage,
    CASE WHEN free_throw_attempts > 0 THEN free_throw_made::DOUBLE / free_throw_attempts END AS free_throw_percentage,
    CASE WHEN total_field_goal_attempts > 0 THEN total_field_goals_made::DOUBLE / total_field_goal_attempts END AS field_goal_percentage,
    CASE WHEN total_turnovers > 0 THEN total_assists::DOUBLE / total_turnovers END AS assist_turnover_ratio,
    CAST(GREATEST(0, total_turnovers - total_offensive_fouls) AS INTEGER) AS non_offensive_foul_turnovers,
    CASE WHEN total_field_goal_attempts > 0 THEN three_point_attempts::DOUBLE / total_field_goal_attempts END AS three_point_attempt_rate,
    CASE WHEN minutes_played > 0 THEN total_points::DOUBLE / minutes_played END AS points_per_minute,
    CASE WHEN minutes_played > 0 THEN total_rebounds::DOUBLE / minutes_played END AS rebounds_per_minute,
    CASE WHEN minutes_played > 0 THEN total_assists::DOUBLE / minutes_played END AS assists_per_minute,
    CASE WHEN minutes_played > 0 THEN steals::DOUBLE / minutes_played END AS steals_per_minute,
    CASE WHEN minutes_played > 0 THEN blocks::DOUBLE / minutes_played END AS blocks_per_minute,
    CASE WHEN minutes_played > 0 THEN (total_defensive_fouls + total_offensive_fouls)::DOUBLE / minutes_played END AS fouls_per_minute,
    total_points::DOUBLE / estimated_games_played AS points_per_estimated_game,
    total_rebounds::DOUBLE / estimated_games_played AS rebounds_per_estimated_game,
    total_assists::DOUBLE / estimated_games_played AS assists_per_estimated_game
  FROM base
)
SELECT *,
  CASE WHEN points_per_estimated_game >= 10 AND rebounds_per_estimated_game >= 10 AND assists_per_estimated_game >= 10
       THEN 1 ELSE 0 END::INTEGER AS triple_double_candidate_flag,
  CASE WHEN points_per_minute > 0.45 AND rebounds_per_minute > 0.18 AND assists_per_minute > 0.12
       THEN 1 ELSE 0 END::INTEGER AS high_impact_player_flag
FROM derived
