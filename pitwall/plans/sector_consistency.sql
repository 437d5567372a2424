WITH -- @current_laps
, -- @clean_air
SELECT race_id, driver, count(*) AS clean_laps,
       count(sector1_ms) AS s1_laps, stddev_samp(sector1_ms) / 1000.0 AS s1_sd_s,
       (quantile_cont(sector1_ms, 0.75) - quantile_cont(sector1_ms, 0.25)) / 1000.0 AS s1_iqr_s,
       count(sector2_ms) AS s2_laps, stddev_samp(sector2_ms) / 1000.0 AS s2_sd_s,
       (quantile_cont(sector2_ms, 0.75) - quantile_cont(sector2_ms, 0.25)) / 1000.0 AS s2_iqr_s,
       count(sector3_ms) AS s3_laps, stddev_samp(sector3_ms) / 1000.0 AS s3_sd_s,
       (quantile_cont(sector3_ms, 0.75) - quantile_cont(sector3_ms, 0.25)) / 1000.0 AS s3_iqr_s
FROM clean GROUP BY race_id, driver
