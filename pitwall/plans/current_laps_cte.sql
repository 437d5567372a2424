current_laps AS (
    SELECT lap_id, season, race_id, session, driver, lap_number, lap_ms, sector1_ms, sector2_ms,
           sector3_ms, is_accurate, compound, position, lap_start_ms, lap_end_ms, received_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY lap_id ORDER BY received_at DESC) AS rn
        FROM laps
        WHERE driver IS NOT NULL AND trim(driver) <> ''
          AND lap_number >= 1
          AND session IN ('FP1', 'FP2', 'FP3', 'Q', 'R')
          AND (lap_ms IS NULL OR lap_ms > 0)
          AND coalesce(sector1_ms, 0) >= 0 AND coalesce(sector2_ms, 0) >= 0
          AND coalesce(sector3_ms, 0) >= 0
          AND coalesce(lap_start_ms, 0) >= 0 AND coalesce(lap_end_ms, 0) >= 0
    ) AS ranked
    WHERE rn = 1
)
