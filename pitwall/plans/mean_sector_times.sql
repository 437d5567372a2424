WITH -- @current_laps
, m AS (
    SELECT race_id, session, driver, count(*) AS complete_laps,
           avg(sector1_ms) / 1000.0 AS s1_s, avg(sector2_ms) / 1000.0 AS s2_s, avg(sector3_ms) / 1000.0 AS s3_s
    FROM current_laps
    WHERE lap_ms IS NOT NULL AND sector1_ms IS NOT NULL AND sector2_ms IS NOT NULL AND sector3_ms IS NOT NULL
    GROUP BY race_id, session, driver)
SELECT *, s1_s + s2_s + s3_s AS total_sector_s FROM m
