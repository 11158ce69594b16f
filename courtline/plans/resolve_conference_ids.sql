-- Each team entry line with the id of the conference named exactly as given.
SELECT e.line_no, e.team_name, e.conference_name,
  (SELECT MIN(c.id) FROM conferences c WHERE c.conference_name = e.conference_name) AS conference_id
FROM team_entries e
