-- Predicted wins for every accepted scoring request with the latest registered model version.
WITH d AS (SELECT DISTINCT ON (request_id) request_id, received_at, body FROM score_requests),
j0 AS (SELECT *, CASE WHEN json_valid(body) THEN body ELSE 'null' END AS jv FROM d),
j AS (SELECT request_id, received_at, json_type(jv) = 'OBJECT' AS is_object, CASE WHEN json_type(jv) = 'OBJECT' THEN jv ELSE '{}' END AS jb FROM j0),
f AS (
  SELECT request_id, received_at, is_object,
    (json_type(jb, '$.team_points_per_minute') IS NOT NULL AND json_type(jb, '$.team_points_per_minute') <> 'NULL') AS p_team_points_per_minute, (json_type(jb, '$.team_two_point_percentage') IS NOT NULL AND json_type(jb, '$.team_two_point_percentage') <> 'NULL') AS p_team_two_point_percentage, (json_type(jb, '$.team_three_point_percentage') IS NOT NULL AND json_type(jb, '$.team_three_point_percentage') <> 'NULL') AS p_team_three_point_percentage, (json_type(jb, '$.team_free_throw_percentage') IS NOT NULL AND json_type(jb, '$.team_free_throw_percentage') <> 'NULL') AS p_team_free_throw_percentage, (json_type(jb, '$.team_assist_turnover_ratio') IS NOT NULL AND json_type(jb, '$.team_assist_turnover_ratio') <> 'NULL') AS p_team_assist_turnover_ratio, (json_type(jb, '$.team_non_offensive_foul_turnovers') IS NOT NULL AND json_type(jb, '$.team_non_offensive_foul_turnovers') <> 'NULL') AS p_team_non_offensive_foul_turnovers, (json_type(jb, '$.team_total_rebounds') IS NOT NULL AND json_type(jb, '$.team_total_rebounds') <> 'NULL') AS p_team_total_rebounds, (json_type(jb, '$.team_offensive_rebound_ratio') IS NOT NULL AND json_type(jb, '$.team_offensive_rebound_ratio') <> 'NULL') AS p_team_offensive_rebound_ratio, (json_type(jb, '$.team_steals_per_minute') IS NOT NULL AND json_type(jb, '$.team_steals_per_minute') <> 'NULL') AS p_team_steals_per_minute, (json_type(jb, '$.team_blocks_per_minute') IS NOT NULL AND json_type(jb, '$.team_blocks_per_minute') <> 'NULL') AS p_team_blocks_per_minute, (json_type(jb, '$.team_three_point_attempt_rate') IS NOT NULL AND json_type(jb, '$.team_three_point_attempt_rate') <> 'NULL') AS p_team_three_point_attempt_rate, (json_type(jb, '$.player_count') IS NOT NULL AND json_type(jb, '$.player_count') <> 'NULL') AS p_player_count, (json_type(jb, '$.avg_height_inches') IS NOT NULL AND json_type(jb, '$.avg_height_inches') <> 'NULL') AS p_avg_height_inches, (json_type(jb, '$.upperclassman_ratio') IS NOT NULL AND json_type(jb, '$.upperclassman_ratio') <> 'NULL') AS p_upperclassman_ratio, (json_type(jb, '$.experience_score') IS NOT NULL AND json_type(jb, '$.experience_score') <> 'NULL') AS p_experience_score, (json_type(jb, '$.team_high_impact_player_count') IS NOT NULL AND json_type(jb, '$.team_high_impact_player_count') <> 'NULL') AS p_team_high_impact_player_count,
    CASE WHEN json_type(jb, '$.team_points_per_minute') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(jb, '$.team_points_per_minute') AS DOUBLE) WHEN json_type(jb, '$.team_points_per_minute') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(jb, '$.team_points_per_minute'), ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(jb, '$.team_points_per_minute'), ' ') AS DOUBLE) END AS team_points_per_minute, CASE WHEN json_type(jb, '$.team_two_point_percentage') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(jb, '$.team_two_point_percentage') AS DOUBLE) WHEN json_type(jb, '$.team_two_point_percentage') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(jb, '$.team_two_point_percentage'), ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(jb, '$.team_two_point_percentage'), ' ') AS DOUBLE) END AS team_two_point_percentage, CASE WHEN json_type(jb, '$.team_three_point_percentage') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(jb, '$.team_three_point_percentage') AS DOUBLE) WHEN json_type(jb, '$.team_three_point_percentage') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(jb, '$.team_three_point_percentage'), ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(jb, '$.team_three_point_percentage'), ' ') AS DOUBLE) END AS team_three_point_percentage, CASE WHEN json_type(jb, '$.team_free_throw_percentage') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(jb, '$.team_free_throw_percentage') AS DOUBLE) WHEN json_type(jb, '$.team_free_throw_percentage') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(jb, '$.team_free_throw_percentage'), ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(jb, '$.team_free_throw_percentage'), ' ') AS DOUBLE) END AS team_free_throw_percentage, CASE WHEN json_type(jb, '$.team_assist_turnover_ratio') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(jb, '$.team_assist_turnover_ratio') AS DOUBLE) WHEN json_type(jb, '$.team_assist_turnover_ratio') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(jb, '$.team_assist_turnover_ratio'), ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(jb, '$.team_assist_turnover_ratio'), ' ') AS DOUBLE) END AS team_assist_turnover_ratio, CASE WHEN json_type(jb, '$.team_non_offensive_foul_turnovers') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(jb, '$.team_non_offensive_foul_turnovers') AS DOUBLE) WHEN json_type(jb, '$.team_non_offensive_foul_turnovers') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(jb, '$.team_non_offensive_foul_turnovers'), ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(jb, '$.team_non_offensive_foul_turnovers'), ' ') AS DOUBLE) END AS team_non_offensive_foul_turnovers, CASE WHEN json_type(jb, '$.team_total_rebounds') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(jb, '$.team_total_rebounds') AS DOUBLE) WHEN json_type(jb, '$.team_total_rebounds') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(jb, '$.team_total_rebounds'), ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(jb, '$.team_total_rebounds'), ' ') AS DOUBLE) END AS team_total_rebounds, CASE WHEN json_type(jb, '$.team_offensive_rebound_ratio') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(jb, '$.team_offensive_rebound_ratio') AS DOUBLE) WHEN json_type(jb, '$.team_offensive_rebound_ratio') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(jb, '$.team_offensive_rebound_ratio'), ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(jb, '$.team_offensive_rebound_ratio'), ' ') AS DOUBLE) END AS team_offensive_rebound_ratio, CASE WHEN json_type(jb, '$.team_steals_per_minute') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(jb, '$.team_steals_per_minute') AS DOUBLE) WHEN json_type(jb, '$.team_steals_per_minute') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(jb, '$.team_steals_per_minute'), ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(jb, '$.team_steals_per_minute'), ' ') AS DOUBLE) END AS team_steals_per_minute, CASE WHEN json_type(jb, '$.team_blocks_per_minute') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(jb, '$.team_blocks_per_minute') AS DOUBLE) WHEN json_type(jb, '$.team_blocks_per_minute') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(jb, '$.team_blocks_per_minute'), ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(jb, '$.team_blocks_per_minute'), ' ') AS DOUBLE) END AS team_blocks_per_minute, CASE WHEN json_type(jb, '$.team_three_point_attempt_rate') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(jb, '$.team_three_point_attempt_rate') AS DOUBLE) WHEN json_type(jb, '$.team_three_point_attempt_rate') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(jb, '$.team_three_point_attempt_rate'), ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(jb, '$.team_three_point_attempt_rate'), ' ') AS DOUBLE) END AS team_three_point_attempt_rate, CASE WHEN json_type(jb, '$.player_count') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(jb, '$.player_count') AS DOUBLE) WHEN json_type(jb, '$.player_count') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(jb, '$.player_count'), ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(jb, '$.player_count'), ' ') AS DOUBLE) END AS player_count, CASE WHEN json_type(jb, '$.avg_height_inches') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(jb, '$.avg_height_inches') AS DOUBLE) WHEN json_type(jb, '$.avg_height_inches') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(jb, '$.avg_height_inches'), ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(jb, '$.avg_height_inches'), ' ') AS DOUBLE) END AS avg_height_inches, CASE WHEN json_type(jb, '$.upperclassman_ratio') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(jb, '$.upperclassman_ratio') AS DOUBLE) WHEN json_type(jb, '$.upperclassman_ratio') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(jb, '$.upperclassman_ratio'), ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(jb, '$.upperclassman_ratio'), ' ') AS DOUBLE) END AS upperclassman_ratio, CASE WHEN json_type(jb, '$.experience_score') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(jb, '$.experience_score') AS DOUBLE) WHEN json_type(jb, '$.experience_score') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(jb, '$.experience_score'), ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(jb, '$.experience_score'), ' ') AS DOUBLE) END AS experience_score, CASE WHEN json_type(jb, '$.team_high_impact_player_count') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(jb, '$.team_high_impact_player_count') AS DOUBLE) WHEN json_type(jb, '$.team_high_impact_player_count') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(jb, '$.team_high_impact_player_count'), ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(jb, '$.team_high_impact_player_count'), ' ') AS DOUBLE) END AS team_high_impact_player_count
  FROM j
),
judged AS (
  SELECT *, CASE WHEN NOT is_object THEN ['malformed_json'] ELSE list_sort(list_filter([
      CASE WHEN NOT p_team_points_per_minute THEN 'missing:team_points_per_minute' END, CASE WHEN NOT p_team_two_point_percentage THEN 'missing:team_two_point_percentage' END, CASE WHEN NOT p_team_three_point_percentage THEN 'missing:team_three_point_percentage' END, CASE WHEN NOT p_team_free_throw_percentage THEN 'missing:team_free_throw_percentage' END, CASE WHEN NOT p_team_assist_turnover_ratio THEN 'missing:team_assist_turnover_ratio' END, CASE WHEN NOT p_team_non_offensive_foul_turnovers THEN 'missing:team_non_offensive_foul_turnovers' END, CASE WHEN NOT p_team_total_rebounds THEN 'missing:team_total_rebounds' END, CASE WHEN NOT p_team_offensive_rebound_ratio THEN 'missing:team_offensive_rebound_ratio' END, CASE WHEN NOT p_team_steals_per_minute THEN 'missing:team_steals_per_minute' END, CASE WHEN NOT p_team_blocks_per_minute THEN 'missing:team_blocks_per_minute' END, CASE WHEN NOT p_team_three_point_attempt_rate THEN 'missing:team_three_point_attempt_rate' END, CASE WHEN NOT p_player_count THEN 'missing:player_count' END, CASE WHEN NOT p_avg_height_inches THEN 'missing:avg_height_inches' END, CASE WHEN NOT p_upperclassman_ratio THEN 'missing:upperclassman_ratio' END, CASE WHEN NOT p_experience_score THEN 'missing:experience_score' END, CASE WHEN NOT p_team_high_impact_player_count THEN 'missing:team_high_impact_player_count' END, CASE WHEN p_team_points_per_minute AND team_points_per_minute IS NULL THEN 'type:team_points_per_minute' END, CASE WHEN p_team_two_point_percentage AND team_two_point_percentage IS NULL THEN 'type:team_two_point_percentage' END, CASE WHEN p_team_three_point_percentage AND team_three_point_percentage IS NULL THEN 'type:team_three_point_percentage' END, CASE WHEN p_team_free_throw_percentage AND team_free_throw_percentage IS NULL THEN 'type:team_free_throw_percentage' END, CASE WHEN p_team_assist_turnover_ratio AND team_assist_turnover_ratio IS NULL THEN 'type:team_assist_turnover_ratio' END, CASE WHEN p_team_non_offensive_foul_turnovers AND team_non_offensive_foul_turnovers IS NULL THEN 'type:team_non_offensive_foul_turnovers' END, CASE WHEN p_team_total_rebounds AND team_total_rebounds IS NULL THEN 'type:team_total_rebounds' END, CASE WHEN p_team_offensive_rebound_ratio AND team_offensive_rebound_ratio IS NULL THEN 'type:team_offensive_rebound_ratio' END, CASE WHEN p_team_steals_per_minute AND team_steals_per_minute IS NULL THEN 'type:team_steals_per_minute' END, CASE WHEN p_team_blocks_per_minute AND team_blocks_per_minute IS NULL THEN 'type:team_blocks_per_minute' END, CASE WHEN p_team_three_point_attempt_rate AND team_three_point_attempt_rate IS NULL THEN 'type:team_three_point_attempt_rate' END, CASE WHEN p_player_count AND player_count IS NULL THEN 'type:player_count' END, CASE WHEN p_avg_height_inches AND avg_height_inches IS NULL THEN 'type:avg_height_inches' END, CASE WHEN p_upperclassman_ratio AND upperclassman_ratio IS NULL THEN 'type:upperclassman_ratio' END, CASE WHEN p_experience_score AND experience_score IS NULL THEN 'type:experience_score' END, CASE WHEN p_team_high_impact_player_count AND team_high_impact_player_count IS NULL THEN 'type:team_high_impact_player_count' END
    ], lambda x: x IS NOT NULL)) END AS reasons
  FROM f
),
model AS (
  SELECT model_name, version, feature_columns, coefficients, intercept FROM model_versions
  WHERE model_name = 'team_regular_season_win_count_linear_regression'
    AND version = (SELECT MAX(version) FROM model_versions WHERE model_name = 'team_regular_season_win_count_linear_regression')
  LIMIT 1
)
SELECT j.request_id, m.model_name, m.version::INTEGER AS model_version, m.intercept + m.coefficients[list_position(m.feature_columns, 'team_points_per_minute')] * team_points_per_minute + m.coefficients[list_position(m.feature_columns, 'team_two_point_percentage')] * team_two_point_percentage + m.coefficients[list_position(m.feature_columns, 'team_three_point_percentage')] * team_three_point_percentage + m.coefficients[list_position(m.feature_columns, 'team_free_throw_percentage')] * team_free_throw_percentage + m.coefficients[list_position(m.feature_columns, 'team_assist_turnover_ratio')] * team_assist_turnover_ratio + m.coefficients[list_position(m.feature_columns, 'team_non_offensive_foul_turnovers')] * team_non_offensive_foul_turnovers + m.coefficients[list_position(m.feature_columns, 'team_total_rebounds')] * team_total_rebounds + m.coefficients[list_position(m.feature_columns, 'team_offensive_rebound_ratio')] * team_offensive_rebound_ratio + m.coefficients[list_position(m.feature_columns, 'team_steals_per_minute')] * team_steals_per_minute + m.coefficients[list_position(m.feature_columns, 'team_blocks_per_minute')] * team_blocks_per_minute + m.coefficients[list_position(m.feature_columns, 'team_three_point_attempt_rate')] * team_three_point_attempt_rate + m.coefficients[list_position(m.feature_columns, 'player_count')] * player_count + m.coefficients[list_position(m.feature_columns, 'avg_height_inches')] * avg_height_inches + m.coefficients[list_position(m.feature_columns, 'upperclassman_ratio')] * upperclassman_ratio + m.coefficients[list_position(m.feature_columns, 'experience_score')] * experience_score + m.coefficients[list_position(m.feature_columns, 'team_high_impact_player_count')] * team_high_impact_player_count AS predicted_regular_season_wins
FROM judged j CROSS JOIN model m WHERE len(j.reasons) = 0
