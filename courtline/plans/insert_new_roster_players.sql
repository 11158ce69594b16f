-- Player and team pairs a roster list would add, with the first line carrying each.
WITH lines AS (SELECT DISTINCT ON (line_no) line_no, player_name, team_name FROM roster_entries),
resolved AS (
  SELECT l.line_no, l.player_name, (SELECT MIN(t.id) FROM teams t WHERE t.team_name = l.team_name) AS team_id FROM lines l
)
SELECT r.player_name, r.team_id, MIN(r.line_no) AS line_no FROM resolved r
WHERE r.team_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM players p WHERE p.player_name = r.player_name AND p.team_id = r.team_id)
GROUP BY r.player_name, r.team_id
