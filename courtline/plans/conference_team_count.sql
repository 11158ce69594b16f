-- Teams per conference id.
SELECT conference_id, COUNT(*)::BIGINT AS team_count FROM teams GROUP BY conference_id
