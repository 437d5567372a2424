WITH -- @current_laps
, -- @clean_air
SELECT p.race_id,
       CAST(row_number() OVER (PARTITION BY p.race_id ORDER BY p.pace_s_per_km ASC NULLS LAST,
                               p.pace_s ASC NULLS LAST, p.driver) AS INTEGER) AS pace_rank,
       p.driver, p.pace_s, p.pace_s_per_km
FROM pace_km p JOIN races r ON p.race_id = r.race_id
WHERE r.season = (SELECT max(season) FROM races) AND r.round = 1
