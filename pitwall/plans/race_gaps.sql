WITH -- @current_laps
SELECT race_id, lap_id, driver, lap_number, CAST(row_number() OVER w AS INTEGER) AS order_pos,
       (lap_end_ms - min(lap_end_ms) OVER (PARTITION BY race_id, lap_number)) / 1000.0 AS gap_leader_s,
       (lap_end_ms - lag(lap_end_ms) OVER w) / 1000.0 AS gap_ahead_s
FROM current_laps WHERE session = 'R' AND lap_end_ms IS NOT NULL
WINDOW w AS (PARTITION BY race_id, lap_number ORDER BY lap_end_ms, driver, lap_id)
