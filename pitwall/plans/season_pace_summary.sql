WITH -- @current_laps
, -- @clean_air
SELECT r.series, r.season, p.driver, count(*) AS races, count(p.pace_s_per_km) AS paced_races,
       avg(p.pace_s_per_km) AS mean_pace_s_per_km
FROM pace_km p JOIN races r ON p.race_id = r.race_id
GROUP BY r.series, r.season, p.driver
