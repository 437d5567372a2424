WITH -- @roster
, -- @teams
SELECT * FROM team_scores
