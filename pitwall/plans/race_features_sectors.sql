WITH -- @all_inputs
SELECT race_id, driver,
       coalesce(quali_s, avg(quali_s) OVER w, 0.0) AS quali_s,
       0.0 AS rain_prob, 27.0 AS temp_c,
       coalesce(s1_s, avg(s1_s) OVER w, 0.0) AS s1_s,
       coalesce(s2_s, avg(s2_s) OVER w, 0.0) AS s2_s,
       coalesce(s3_s, avg(s3_s) OVER w, 0.0) AS s3_s,
       label_complete_s AS label
FROM inputs WINDOW w AS (PARTITION BY race_id)
