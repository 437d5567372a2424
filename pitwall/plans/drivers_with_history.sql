WITH -- @current_laps
, -- @roster
, -- @history_map
SELECT r.race_id, r.driver, h.history_race_id
FROM roster r JOIN history_map h ON h.race_id = r.race_id
WHERE EXISTS (
    SELECT 1 FROM current_laps c
    WHERE c.race_id = h.history_race_id AND c.driver = r.driver AND c.session = 'R'
      AND c.lap_ms IS NOT NULL AND c.sector1_ms IS NOT NULL AND c.sector2_ms IS NOT NULL
      AND c.sector3_ms IS NOT NULL)
