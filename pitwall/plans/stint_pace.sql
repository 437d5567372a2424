WITH -- @current_laps
, -- @clean_air
, stops AS (SELECT DISTINCT race_id, driver, in_lap FROM pit_stops),
aged AS (
    SELECT c.race_id, c.driver, c.lap_id, c.lap_number, c.lap_ms, 1 + count(s.in_lap) AS stint_no,
           c.lap_number - coalesce(max(s.in_lap), 0) AS age
    FROM clean c LEFT JOIN stops s ON s.race_id = c.race_id AND s.driver = c.driver AND s.in_lap < c.lap_number
    GROUP BY c.race_id, c.driver, c.lap_id, c.lap_number, c.lap_ms)
SELECT race_id, driver, CAST(stint_no AS INTEGER) AS stint_no, min(lap_number) AS first_lap, max(lap_number) AS last_lap,
       count(*) AS clean_laps, avg(lap_ms) / 1000.0 AS pace_s, avg(age) FILTER (WHERE lap_ms IS NOT NULL) AS mean_tyre_age
FROM aged GROUP BY race_id, driver, stint_no
