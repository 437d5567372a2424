WITH -- @current_laps
, -- @clean_air
, begun AS (SELECT race_id, driver, lap_end_ms - lap_ms AS begin_ms FROM current_laps WHERE session = 'R'),
judged AS (
    SELECT c.race_id, c.driver, c.lap_ms, EXISTS (
        SELECT 1 FROM begun b
        WHERE b.race_id = c.race_id AND b.driver <> c.driver
          AND b.begin_ms < c.lap_end_ms - c.lap_ms AND b.begin_ms >= c.lap_end_ms - c.lap_ms - 2000) AS traffic
    FROM candidates c WHERE c.lap_ms IS NOT NULL)
SELECT race_id, driver, count(*) FILTER (WHERE traffic) AS traffic_laps, count(*) FILTER (WHERE NOT traffic) AS clear_laps,
       avg(lap_ms) FILTER (WHERE traffic) / 1000.0 AS traffic_s, avg(lap_ms) FILTER (WHERE NOT traffic) / 1000.0 AS clear_s,
       avg(lap_ms) FILTER (WHERE traffic) / 1000.0 - avg(lap_ms) FILTER (WHERE NOT traffic) / 1000.0 AS cost_s
FROM judged GROUP BY race_id, driver
