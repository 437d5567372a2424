WITH -- @all_inputs
, adj AS (
    SELECT *, CASE WHEN rain_prob >= 0.75 THEN quali_s + wet_change_pct ELSE quali_s END AS quali_adj_s
    FROM inputs)
SELECT race_id, driver,
       coalesce(quali_adj_s, avg(quali_adj_s) OVER w, 0.0) AS quali_adj_s,
       rain_prob, coalesce(temp_c, avg(temp_c) OVER w, 0.0) AS temp_c,
       coalesce(team_score, avg(team_score) OVER w, 0.0) AS team_score,
       coalesce(pace_s_per_km, avg(pace_s_per_km) OVER w, 0.0) AS pace_s_per_km,
       coalesce(label_lap_s, avg(label_lap_s) OVER w) AS label,
       label_lap_s IS NULL AND avg(label_lap_s) OVER w IS NOT NULL AS label_imputed
FROM adj WINDOW w AS (PARTITION BY race_id)
