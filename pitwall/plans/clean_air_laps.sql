WITH -- @current_laps
, -- @clean_air
SELECT race_id, lap_id, driver, lap_number, position, lap_start_ms, lap_ms, compound FROM clean
