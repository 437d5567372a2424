WITH -- @current_laps
, -- @clean_air
SELECT race_id,
       CAST(row_number() OVER (PARTITION BY race_id ORDER BY pace_s_per_km ASC NULLS LAST,
                               pace_s ASC NULLS LAST, driver) AS INTEGER) AS pace_rank,
       driver, pace_s, pace_s_per_km
FROM pace_km
