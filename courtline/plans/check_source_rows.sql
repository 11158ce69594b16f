-- Source rows breaking a declared column rule, with the sorted rule names.
SELECT * FROM (
  SELECT 'conferences' AS table_name, id, list_sort(list_distinct(list_filter([
      CASE WHEN id IS NULL THEN 'not_null:id' END,
      CASE WHEN conference_name IS NULL THEN 'not_null:conference_name' END,
      CASE WHEN short_name IS NULL THEN 'not_null:short_name' END,
      CASE WHEN created_at IS NULL THEN 'not_null:created_at' END
    ], lambda x: x IS NOT NULL))) AS rules FROM conferences
  UNION ALL
  SELECT 'teams' AS table_name, id, list_sort(list_distinct(list_filter([
      CASE WHEN id IS NULL THEN 'not_null:id' END,
      CASE WHEN team_name IS NULL THEN 'not_null:team_name' END,
      CASE WHEN conference_id IS NULL THEN 'not_null:conference_id' END,
      CASE WHEN regular_season_record IS NULL THEN 'not_null:regular_season_record' END,
      CASE WHEN regular_season_wins IS NULL THEN 'not_null:regular_season_wins' END,
      CASE WHEN regular_season_losses IS NULL THEN 'not_null:regular_season_losses' END,
      CASE WHEN created_at IS NULL THEN 'not_null:created_at' END,
      CASE WHEN regular_season_wins < 0 THEN 'negative:regular_season_wins' END,
      CASE WHEN regular_season_losses < 0 THEN 'negative:regular_season_losses' END,
      CASE WHEN regular_season_wins + regular_season_losses = 0 THEN 'no_games' END
    ], lambda x: x IS NOT NULL))) AS rules FROM teams
  UNION ALL
  SELECT 'players' AS table_name, id, list_sort(list_distinct(list_filter([
      CASE WHEN id IS NULL THEN 'not_null:id' END,
      CASE WHEN player_name IS NULL THEN 'not_null:player_name' END,
      CASE WHEN team_id IS NULL THEN 'not_null:team_id' END,
      CASE WHEN created_at IS NULL THEN 'not_null:created_at' END,
      CASE WHEN height_inches <= 0 THEN 'height_not_positive' END
    ], lambda x: x IS NOT NULL))) AS rules FROM players
  UNION ALL
  SELECT 'player_season_stats' AS table_name, id, list_sort(list_distinct(list_filter([
      CASE WHEN id IS NULL THEN 'not_null:id' END,
      CASE WHEN player_id IS NULL THEN 'not_null:player_id' END,
      CASE WHEN season_year IS NULL THEN 'not_null:season_year' END,
      CASE WHEN minutes_played IS NULL THEN 'not_null:minutes_played' END,
      CASE WHEN two_point_attempts IS NULL THEN 'not_null:two_point_attempts' END,
      CASE WHEN two_point_made IS NULL THEN 'not_null:two_point_made' END,
      CASE WHEN three_point_attempts IS NULL THEN 'not_null:three_point_attempts' END,
      CASE WHEN three_point_made IS NULL THEN 'not_null:three_point_made' END,
      CASE WHEN free_throw_attempts IS NULL THEN 'not_null:free_throw_attempts' END,
      CASE WHEN free_throw_made IS NULL THEN 'not_null:free_throw_made' END,
      CASE WHEN total_assists IS NULL THEN 'not_null:total_assists' END,
      CASE WHEN offensive_rebounds IS NULL THEN 'not_null:offensive_rebounds' END,
      CASE WHEN defensive_rebounds IS NULL THEN 'not_null:defensive_rebounds' END,
      CASE WHEN steals IS NULL THEN 'not_null:steals' END,
      CASE WHEN blocks IS NULL THEN 'not_null:blocks' END,
      CASE WHEN total_defensive_fouls IS NULL THEN 'not_null:total_defensive_fouls' END,
      CASE WHEN total_offensive_fouls IS NULL THEN 'not_null:total_offensive_fouls' END,
      CASE WHEN total_turnovers IS NULL THEN 'not_null:total_turnovers' END,
      CASE WHEN created_at IS NULL THEN 'not_null:created_at' END,
      CASE WHEN minutes_played < 0 THEN 'negative:minutes_played' END,
      CASE WHEN two_point_attempts < 0 THEN 'negative:two_point_attempts' END,
      CASE WHEN two_point_made < 0 THEN 'negative:two_point_made' END,
      CASE WHEN three_point_attempts < 0 THEN 'negative:three_point_attempts' END,
      CASE WHEN three_point_made < 0 THEN 'negative:three_point_made' END,
      CASE WHEN free_throw_attempts < 0 THEN 'negative:free_throw_attempts' END,
      CASE WHEN free_throw_made < 0 THEN 'negative:free_throw_made' END,
      CASE WHEN total_assists < 0 THEN 'negative:total_assists' END,
      CASE WHEN offensive_rebounds < 0 THEN 'negative:offensive_rebounds' END,
      CASE WHEN defensive_rebounds < 0 THEN 'negative:defensive_rebounds' END,
      CASE WHEN steals < 0 THEN 'negative:steals' END,
      CASE WHEN blocks < 0 THEN 'negative:blocks' END,
      CASE WHEN total_defensive_fouls < 0 THEN 'negative:total_defensive_fouls' END,
      CASE WHEN total_offensive_fouls < 0 THEN 'negative:total_offensive_fouls' END,
      CASE WHEN total_turnovers < 0 THEN 'negative:total_turnovers' END,
      CASE WHEN two_point_made > two_point_attempts THEN 'made_gt_attempts:two_point' END,
      CASE WHEN three_point_made > three_point_attempts THEN 'made_gt_attempts:three_point' END,
      CASE WHEN free_throw_made > free_throw_attempts THEN 'made_gt_attempts:free_throw' END
    ], lambda x: x IS NOT NULL))) AS rules FROM player_season_stats
) WHERE len(rules) > 0
