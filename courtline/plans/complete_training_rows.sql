-- Training rows with all 16 model features and the target present.
WITH td AS (
WITH team_stats AS (
WITH pm AS (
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

), agg AS (
  SELECT team_id,
    CAST(SUM(minutes_played) AS BIGINT) AS team_total_minutes_played,
    CAST(SUM(total_points) AS BIGINT) AS team_total_points,
    CAST(SUM(two_point_attempts) AS BIGINT) AS team_total_two_point_attempts,
    CAST(SUM(two_point_made) AS BIGINT) AS team_total_two_point_made,
    CAST(SUM(three_point_attempts) AS BIGINT) AS team_total_three_point_attempts,
    CAST(SUM(three_point_made) AS BIGINT) AS team_total_three_point_made,
    CAST(SUM(free_throw_attempts) AS BIGINT) AS team_total_free_throw_attempts,
    CAST(SUM(free_throw_made) AS BIGINT) AS team_total_free_throw_made,
    CAST(SUM(total_assists) AS BIGINT) AS team_total_assists,
    CAST(SUM(offensive_rebounds) AS BIGINT) AS team_total_offensive_rebounds,
    CAST(SUM(defensive_rebounds) AS BIGINT) AS team_total_defensive_rebounds,
    CAST(SUM(total_rebounds) AS BIGINT) AS team_total_rebounds,
    CAST(SUM(steals) AS BIGINT) AS team_total_steals,
    CAST(SUM(blocks) AS BIGINT) AS team_total_blocks,
    CAST(SUM(total_turnovers) AS BIGINT) AS team_total_turnovers,
    CAST(SUM(total_defensive_fouls) AS BIGINT) AS team_total_defensive_fouls,
    CAST(SUM(total_offensive_fouls) AS BIGINT) AS team_total_offensive_fouls,
    CAST(SUM(non_offensive_foul_turnovers) AS BIGINT) AS team_non_offensive_foul_turnovers,
    CAST(SUM(triple_double_candidate_flag) AS BIGINT) AS team_triple_double_candidate_count,
    CAST(SUM(high_impact_player_flag) AS BIGINT) AS team_high_impact_player_count,
    AVG(two_point_percentage) AS avg_two_point_percentage,
    AVG(three_point_percentage) AS avg_three_point_percentage,
    AVG(free_throw_percentage) AS avg_free_throw_percentage,
    AVG(field_goal_percentage) AS avg_field_goal_percentage,
    AVG(assist_turnover_ratio) AS avg_assist_turnover_ratio,
    AVG(three_point_attempt_rate) AS avg_three_point_attempt_rate,
    AVG(points_per_minute) AS avg_points_per_minute,
    AVG(rebounds_per_minute) AS avg_rebounds_per_minute,
    AVG(assists_per_minute) AS avg_assists_per_minute,
    AVG(steals_per_minute) AS avg_steals_per_minute,
    AVG(blocks_per_minute) AS avg_blocks_per_minute,
    AVG(fouls_per_minute) AS avg_fouls_per_minute
  FROM pm GROUP BY team_id
)
SELECT team_id, team_total_minutes_played, team_total_points, team_total_two_point_attempts, team_total_two_point_made, team_total_three_point_attempts, team_total_three_point_made, team_total_free_throw_attempts, team_total_free_throw_made, team_total_assists, team_total_offensive_rebounds, team_total_defensive_rebounds, team_total_rebounds, team_total_steals, team_total_blocks, team_total_turnovers, team_total_defensive_fouls, team_total_offensive_fouls, team_non_offensive_foul_turnovers, team_triple_double_candidate_count, team_high_impact_player_count, avg_two_point_percentage, avg_three_point_percentage, avg_free_throw_percentage, avg_field_goal_percentage, avg_assist_turnover_ratio, avg_three_point_attempt_rate, avg_points_per_minute, avg_rebounds_per_minute, avg_assists_per_minute, avg_steals_per_minute, avg_blocks_per_minute, avg_fouls_per_minute,
    CASE WHEN team_total_two_point_attempts > 0 THEN (team_total_two_point_made)::DOUBLE / (team_total_two_point_attempts) END AS team_two_point_percentage,
    CASE WHEN team_total_three_point_attempts > 0 THEN (team_total_three_point_made)::DOUBLE / (team_total_three_point_attempts) END AS team_three_point_percentage,
    CASE WHEN team_total_free_throw_attempts > 0 THEN (team_total_free_throw_made)::DOUBLE / (team_total_free_throw_attempts) END AS team_free_throw_percentage,
    CASE WHEN team_total_two_point_attempts + team_total_three_point_attempts > 0 THEN (team_total_two_point_made + team_total_three_point_made)::DOUBLE / (team_total_two_point_attempts + team_total_three_point_attempts) END AS team_field_goal_percentage,
    CASE WHEN team_total_turnovers > 0 THEN (team_total_assists)::DOUBLE / (team_total_turnovers) END AS team_assist_turnover_ratio,
    CASE WHEN team_total_rebounds > 0 THEN (team_total_offensive_rebounds)::DOUBLE / (team_total_rebounds) END AS team_offensive_rebound_ratio,
    CASE WHEN team_total_rebounds > 0 THEN (team_total_defensive_rebounds)::DOUBLE / (team_total_rebounds) END AS team_defensive_rebound_ratio,
    CASE WHEN team_total_minutes_played > 0 THEN (team_total_points)::DOUBLE / (team_total_minutes_played) END AS team_points_per_minute,
    CASE WHEN team_total_minutes_played > 0 THEN (team_total_steals)::DOUBLE / (team_total_minutes_played) END AS team_steals_per_minute,
    CASE WHEN team_total_minutes_played > 0 THEN (team_total_blocks)::DOUBLE / (team_total_minutes_played) END AS team_blocks_per_minute,
    CASE WHEN team_total_minutes_played > 0 THEN (team_total_defensive_fouls + team_total_offensive_fouls)::DOUBLE / (team_total_minutes_played) END AS team_fouls_per_minute,
    CASE WHEN team_total_two_point_attempts + team_total_three_point_attempts > 0 THEN (team_total_three_point_attempts)::DOUBLE / (team_total_two_point_attempts + team_total_three_point_attempts) END AS team_three_point_attempt_rate
FROM agg

), roster AS (
WITH c AS (
  SELECT team_id,
    COUNT(*) AS player_count,
    AVG(height_inches) AS avg_height_inches,
    COUNT(*) FILTER (WHERE position = 'G') AS guard_count,
    COUNT(*) FILTER (WHERE position = 'F') AS forward_count,
    COUNT(*) FILTER (WHERE position = 'C') AS center_count,
    COUNT(*) FILTER (WHERE class_year = 'FR') AS freshman_count,
    COUNT(*) FILTER (WHERE class_year = 'SO') AS sophomore_count,
    COUNT(*) FILTER (WHERE class_year = 'JR') AS junior_count,
    COUNT(*) FILTER (WHERE class_year = 'SR') AS senior_count,
    COUNT(*) FILTER (WHERE class_year = 'GR') AS grad_count
  FROM players GROUP BY team_id
)
SELECT team_id, player_count, avg_height_inches, guard_count, forward_count, center_count,
  freshman_count, sophomore_count, junior_count, senior_count, grad_count,
  (junior_count + senior_count + grad_count)::DOUBLE / player_count AS upperclassman_ratio,
  (freshman_count + 2 * sophomore_count + 3 * junior_count + 4 * senior_count + 5 * grad_count)::DOUBLE / player_count AS experience_score,
  guard_count::DOUBLE / player_count AS guard_ratio,
  forward_count::DOUBLE / player_count AS forward_ratio,
  center_count::DOUBLE / player_count AS center_ratio
FROM c

)
SELECT t.id AS team_id, t.team_name, t.conference_id,
  r.player_count, r.avg_height_inches, r.guard_count, r.forward_count, r.center_count, r.freshman_count, r.sophomore_count, r.junior_count, r.senior_count, r.grad_count, r.upperclassman_ratio, r.experience_score, r.guard_ratio, r.forward_ratio, r.center_ratio,
  s.team_total_points, s.team_total_assists, s.team_total_rebounds, s.team_total_offensive_rebounds, s.team_total_defensive_rebounds, s.team_total_turnovers, s.team_total_steals, s.team_total_blocks, s.team_total_defensive_fouls, s.team_total_offensive_fouls, s.team_non_offensive_foul_turnovers, s.team_triple_double_candidate_count, s.team_high_impact_player_count,
  s.team_two_point_percentage, s.team_three_point_percentage, s.team_free_throw_percentage, s.team_field_goal_percentage, s.team_assist_turnover_ratio, s.team_offensive_rebound_ratio, s.team_defensive_rebound_ratio, s.team_points_per_minute, s.team_steals_per_minute, s.team_blocks_per_minute, s.team_fouls_per_minute, s.team_three_point_attempt_rate,
  s.avg_two_point_percentage, s.avg_three_point_percentage, s.avg_free_throw_percentage, s.avg_field_goal_percentage, s.avg_assist_turnover_ratio, s.avg_three_point_attempt_rate, s.avg_points_per_minute, s.avg_rebounds_per_minute, s.avg_assists_per_minute, s.avg_steals_per_minute, s.avg_blocks_per_minute, s.avg_fouls_per_minute,
  t.regular_season_wins AS target_regular_season_wins
FROM teams t JOIN roster r ON r.team_id = t.id JOIN team_stats s ON s.team_id = t.id
)
SELECT team_id, team_points_per_minute::DOUBLE AS team_points_per_minute, team_two_point_percentage::DOUBLE AS team_two_point_percentage, team_three_point_percentage::DOUBLE AS team_three_point_percentage, team_free_throw_percentage::DOUBLE AS team_free_throw_percentage, team_assist_turnover_ratio::DOUBLE AS team_assist_turnover_ratio, team_non_offensive_foul_turnovers::DOUBLE AS team_non_offensive_foul_turnovers, team_total_rebounds::DOUBLE AS team_total_rebounds, team_offensive_rebound_ratio::DOUBLE AS team_offensive_rebound_ratio, team_steals_per_minute::DOUBLE AS team_steals_per_minute, team_blocks_per_minute::DOUBLE AS team_blocks_per_minute, team_three_point_attempt_rate::DOUBLE AS team_three_point_attempt_rate, player_count::DOUBLE AS player_count, avg_height_inches::DOUBLE AS avg_height_inches, upperclassman_ratio::DOUBLE AS upperclassman_ratio, experience_score::DOUBLE AS experience_score, team_high_impact_player_count::DOUBLE AS team_high_impact_player_count, target_regular_season_wins
FROM td
WHERE team_points_per_minute IS NOT NULL AND NOT isnan(team_points_per_minute::DOUBLE)
  AND team_two_point_percentage IS NOT NULL AND NOT isnan(team_two_point_percentage::DOUBLE)
  AND team_three_point_percentage IS NOT NULL AND NOT isnan(team_three_point_percentage::DOUBLE)
  AND team_free_throw_percentage IS NOT NULL AND NOT isnan(team_free_throw_percentage::DOUBLE)
  AND team_assist_turnover_ratio IS NOT NULL AND NOT isnan(team_assist_turnover_ratio::DOUBLE)
  AND team_non_offensive_foul_turnovers IS NOT NULL AND NOT isnan(team_non_offensive_foul_turnovers::DOUBLE)
  AND team_total_rebounds IS NOT NULL AND NOT isnan(team_total_rebounds::DOUBLE)
  AND team_offensive_rebound_ratio IS NOT NULL AND NOT isnan(team_offensive_rebound_ratio::DOUBLE)
  AND team_steals_per_minute IS NOT NULL AND NOT isnan(team_steals_per_minute::DOUBLE)
  AND team_blocks_per_minute IS NOT NULL AND NOT isnan(team_blocks_per_minute::DOUBLE)
  AND team_three_point_attempt_rate IS NOT NULL AND NOT isnan(team_three_point_attempt_rate::DOUBLE)
  AND player_count IS NOT NULL AND NOT isnan(player_count::DOUBLE)
  AND avg_height_inches IS NOT NULL AND NOT isnan(avg_height_inches::DOUBLE)
  AND upperclassman_ratio IS NOT NULL AND NOT isnan(upperclassman_ratio::DOUBLE)
  AND experience_score IS NOT NULL AND NOT isnan(experience_score::DOUBLE)
  AND team_high_impact_player_count IS NOT NULL AND NOT isnan(team_high_impact_player_count::DOUBLE)
  AND target_regular_season_wins IS NOT NULL
