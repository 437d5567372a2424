WITH -- @all_inputs
SELECT race_id, driver,
       coalesce(quali_s, avg(quali_s) OVER w, 0.0) AS quali_s,
       coalesce(rain_prob * 100, avg(rain_prob * 100) OVER w, 0.0) AS rain_pct,
       coalesce(temp_c, avg(temp_c) OVER w, 0.0) AS temp_c,
       coalesce(s1_s, avg(s1_s) OVER w, 0.0) AS s1_s,
       coalesce(s2_s, avg(s2_s) OVER w, 0.0) AS s2_s,
       coalesce(s3_s, avg(s3_s) OVER w, 0.0) AS s3_s,
       coalesce(wet_change_pct, avg(wet_change_pct) OVER w, 0.0) AS wet_change_pct,
       label_complete_s AS label
FROM inputs WINDOW w AS (PARTITION BY race_id)
