WITH -- @current_laps
SELECT race_id, session, driver,
       count(lap_ms) AS laps,
       avg(lap_ms) / 1000.0 AS mean_lap_s,
       count(*) FILTER (WHERE lap_ms IS NOT NULL AND sector1_ms IS NOT NULL AND sector2_ms IS NOT NULL
                        AND sector3_ms IS NOT NULL) AS complete_laps,
       avg(CASE WHEN lap_ms IS NOT NULL AND sector1_ms IS NOT NULL AND sector2_ms IS NOT NULL
                     AND sector3_ms IS NOT NULL THEN lap_ms END) / 1000.0 AS mean_complete_lap_s
FROM current_laps GROUP BY race_id, session, driver
