WITH -- @current_laps
, ends AS (
    SELECT race_id, driver, lap_number, lap_end_ms FROM current_laps WHERE session = 'R' AND lap_end_ms IS NOT NULL
), lap_ends AS (
    SELECT race_id, driver, lap_number, min(lap_end_ms) AS ended FROM ends GROUP BY ALL
), stops AS (
    SELECT race_id, driver, in_lap, min(pit_in_ms) AS pit_in_ms, min(pit_out_ms) AS pit_out_ms FROM pit_stops GROUP BY ALL
), around AS (
    SELECT a.race_id, a.driver, a.lap_number + 1 AS in_lap, a.ended AS before, b.ended AS after
    FROM lap_ends a JOIN lap_ends b ON a.race_id = b.race_id AND a.driver = b.driver AND b.lap_number = a.lap_number + 2
)
SELECT s.race_id, s.driver, s.in_lap, (pit_out_ms - pit_in_ms) / 1000.0 AS stop_s,
       CASE WHEN pit_in_ms IS NOT NULL AND pit_out_ms IS NOT NULL THEN
           (SELECT count(DISTINCT e.driver) FROM ends e WHERE e.race_id = s.race_id AND e.driver <> s.driver
            AND e.lap_end_ms > s.pit_in_ms AND e.lap_end_ms <= s.pit_out_ms) END AS cars_past,
       CASE WHEN own.driver IS NOT NULL THEN
           (SELECT count(*) FROM around r WHERE r.race_id = s.race_id AND r.in_lap = s.in_lap
            AND r.before > own.before AND r.after < own.after) END AS places_lost
FROM stops s LEFT JOIN around own ON own.race_id = s.race_id AND own.driver = s.driver AND own.in_lap = s.in_lap
