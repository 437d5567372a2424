WITH -- @current_laps
, -- @clean_air
SELECT race_id, driver, compound, clean_laps, pace_s, pace_s_per_km FROM pace_km
