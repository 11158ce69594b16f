-- Each distinct roster line with the id of the team named exactly as given.
WITH lines AS (SELECT DISTINCT ON (line_no) line_no, player_name, team_name FROM roster_entries)
SELECT l.line_no, l.player_name, l.team_name,
  (SELECT MIN(t.id) FROM teams t WHERE t.team_name = l.team_name) AS team_id
FROM lines l
