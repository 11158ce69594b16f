-- Natural keys carried by two or more distinct entry lines.
SELECT 'team_entries' AS table_name, team_name, NULL::VARCHAR AS player_name,
       COUNT(DISTINCT line_no)::BIGINT AS line_count, MIN(line_no) AS first_line_no
FROM team_entries GROUP BY team_name HAVING COUNT(DISTINCT line_no) >= 2
UNION ALL
SELECT 'roster_entries', team_name, player_name, COUNT(DISTINCT line_no)::BIGINT, MIN(line_no)
FROM roster_entries GROUP BY player_name, team_name HAVING COUNT(DISTINCT line_no) >= 2
