-- Roster entry lines that block the all-or-nothing load: their team name matches no team.
WITH lines AS (SELECT DISTINCT ON (line_no) line_no, player_name, team_name FROM roster_entries)
SELECT line_no, player_name, team_name, ['unknown_team'] AS rules
FROM lines l WHERE NOT EXISTS (SELECT 1 FROM teams t WHERE t.team_name = l.team_name)
