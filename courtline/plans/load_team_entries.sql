-- Team entry lines that block the all-or-nothing load, with their rules.
WITH r AS (
  SELECT e.*, (SELECT MIN(c.id) FROM conferences c WHERE c.conference_name = e.conference_name) AS conference_id
  FROM team_entries e
),
rep AS (SELECT team_name FROM team_entries GROUP BY team_name HAVING COUNT(DISTINCT line_no) >= 2),
judged AS (
  SELECT line_no, team_name, list_sort(list_filter([
      CASE WHEN conference_id IS NULL THEN 'unknown_conference' END,
      CASE WHEN regular_season_wins < 0 THEN 'negative:regular_season_wins' END,
      CASE WHEN regular_season_losses < 0 THEN 'negative:regular_season_losses' END,
      CASE WHEN regular_season_wins + regular_season_losses = 0 THEN 'no_games' END,
      CASE WHEN team_name IN (SELECT team_name FROM rep) THEN 'repeated_name' END
    ], lambda x: x IS NOT NULL)) AS rules
  FROM r
)
SELECT line_no, team_name, rules FROM judged WHERE len(rules) > 0
