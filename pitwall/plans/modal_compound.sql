WITH -- @current_laps
, -- @clean_air
SELECT m.race_id, m.compound, m.compound_laps, v.valid_laps
FROM modes m JOIN (SELECT race_id, count(*) AS valid_laps FROM valid GROUP BY race_id) AS v
  ON m.race_id = v.race_id
