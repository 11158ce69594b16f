-- Per team: roster size, mean height, exact category counts, shares and experience score.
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
