-- Pooled wins, losses and win share per conference.
SELECT conference_id, SUM(regular_season_wins)::BIGINT AS total_wins, SUM(regular_season_losses)::BIGINT AS total_losses,
  CASE WHEN SUM(regular_season_wins) + SUM(regular_season_losses) <> 0
       THEN SUM(regular_season_wins)::DOUBLE / (SUM(regular_season_wins) + SUM(regular_season_losses)) END AS conference_win_percentage
FROM teams GROUP BY conference_id
