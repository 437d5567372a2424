WITH -- @current_laps
, last_lap AS (
    SELECT race_id, driver, lap_number AS laps_done, lap_end_ms AS last_end_ms FROM (
        SELECT *, row_number() OVER (PARTITION BY race_id, driver ORDER BY lap_number DESC) AS rk
        FROM current_laps WHERE session = 'R') AS r
    WHERE rk = 1)
SELECT race_id, driver, laps_done, last_end_ms,
       CAST(row_number() OVER (PARTITION BY race_id ORDER BY laps_done DESC, last_end_ms ASC NULLS LAST, driver)
            AS INTEGER) AS running_pos
FROM last_lap
