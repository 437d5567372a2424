WITH -- @current_laps
, -- @tyre_runs
, centred AS (
    SELECT *, age - avg(age) OVER run AS older, (lap_ms - avg(lap_ms) OVER run) / 1000.0 AS slower
    FROM runs WINDOW run AS (PARTITION BY race_id, driver, stint_no, compound))
SELECT race_id, compound, count(*) AS laps, count(DISTINCT (driver, stint_no)) AS runs,
       sum(older * slower) / nullif(sum(older * older), 0) AS wear_s_per_lap
FROM centred GROUP BY race_id, compound
