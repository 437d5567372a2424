WITH -- @roster
, -- @teams
SELECT * FROM driver_scores
