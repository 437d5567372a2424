WITH -- @current_laps
, timed AS (SELECT * FROM current_laps WHERE session = 'R' AND lap_end_ms IS NOT NULL),
ends AS (SELECT race_id, driver, lap_end_ms, max(lap_number) AS last_lap FROM timed GROUP BY ALL),
finished AS (
    SELECT race_id, min(lap_end_ms) AS over_ms FROM timed t
    WHERE lap_number = (SELECT max(lap_number) FROM timed u WHERE u.race_id = t.race_id) GROUP BY race_id),
silences AS (
    SELECT race_id, driver, lap_end_ms AS silent_from_ms, last_lap,
           lead(lap_end_ms) OVER (PARTITION BY race_id, driver ORDER BY lap_end_ms) AS resumed_ms
    FROM ends)
SELECT race_id, driver, silent_from_ms, last_lap, resumed_ms, (coalesce(resumed_ms, over_ms) - silent_from_ms) / 1000.0 AS silent_s
FROM silences JOIN finished USING (race_id)
WHERE coalesce(resumed_ms, over_ms) - silent_from_ms > 600000
