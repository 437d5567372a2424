WITH -- @current_laps
SELECT race_id, session, driver, count(*) AS laps, max(lap_number) AS last_lap
FROM current_laps GROUP BY race_id, session, driver
