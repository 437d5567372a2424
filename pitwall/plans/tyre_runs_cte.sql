stops AS (SELECT DISTINCT race_id, driver, in_lap FROM pit_stops),
runs AS (
    SELECT c.race_id, c.driver, c.compound, c.lap_id, c.lap_number, c.lap_ms, 1 + count(s.in_lap) AS stint_no,
           c.lap_number - coalesce(max(s.in_lap), 0) AS age
    FROM current_laps c LEFT JOIN stops s ON s.race_id = c.race_id AND s.driver = c.driver AND s.in_lap < c.lap_number
    WHERE c.session = 'R' AND c.lap_number > 1 AND c.is_accurate AND c.lap_ms IS NOT NULL AND c.compound IS NOT NULL
    GROUP BY c.race_id, c.driver, c.compound, c.lap_id, c.lap_number, c.lap_ms)
