WITH -- @current_laps
, -- @clean_air
, -- @roster
, -- @teams
, found AS (
    SELECT race_id, driver FROM current_laps UNION SELECT race_id, driver FROM results UNION SELECT race_id, driver FROM roster)
SELECT f.race_id, f.driver, t.team,
       (SELECT min(lap_ms) / 1000.0 FROM current_laps c WHERE c.race_id = f.race_id AND c.driver = f.driver AND session LIKE 'FP%') AS practice_best_s,
       r.quali_s, s.grid_pos, s.finish_pos, s.status, coalesce(l.race_laps, 0) AS race_laps, l.race_mean_s, p.pace_s,
       (SELECT count(DISTINCT in_lap) FROM pit_stops b WHERE b.race_id = f.race_id AND b.driver = f.driver) AS stops
FROM found f
LEFT JOIN driver_team t USING (race_id, driver)
LEFT JOIN roster r USING (race_id, driver)
LEFT JOIN (SELECT DISTINCT * FROM results) s USING (race_id, driver)
LEFT JOIN (SELECT race_id, driver, count(*) AS race_laps, avg(lap_ms) / 1000.0 AS race_mean_s
           FROM current_laps WHERE session = 'R' GROUP BY ALL) l USING (race_id, driver)
LEFT JOIN pace p USING (race_id, driver)
