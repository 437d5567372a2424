WITH -- @current_laps
, -- @clean_air
, cand AS (SELECT race_id, count(*) AS candidate_laps FROM candidates GROUP BY race_id),
kept AS (SELECT race_id, count(*) AS clean_laps, count(DISTINCT driver) AS drivers FROM clean GROUP BY race_id)
SELECT c.race_id, m.compound, coalesce(k.clean_laps, 0) AS clean_laps, coalesce(k.drivers, 0) AS drivers,
       c.candidate_laps, r.track_km
FROM cand c JOIN modes m ON c.race_id = m.race_id
LEFT JOIN kept k ON c.race_id = k.race_id
LEFT JOIN races r ON c.race_id = r.race_id
