WITH -- @all_inputs
, adj AS (
    SELECT *, CASE WHEN rain_prob >= 0.75 THEN quali_s * (1.0 + wet_change_pct / 100.0) ELSE quali_s END AS quali_adj_s
    FROM inputs WHERE has_history)
SELECT race_id, driver,
       coalesce(quali_adj_s, median(quali_adj_s) OVER w, 0.0) AS quali_adj_s,
       coalesce(rain_prob, median(rain_prob) OVER w, 0.0) AS rain_prob,
       coalesce(temp_c, median(temp_c) OVER w, 0.0) AS temp_c,
       coalesce(team_score, median(team_score) OVER w, 0.0) AS team_score,
       coalesce(pace_s, median(pace_s) OVER w, 0.0) AS pace_s,
       coalesce(position_change, median(position_change) OVER w, 0.0) AS position_change,
       label_complete_s AS label
FROM adj WINDOW w AS (PARTITION BY race_id)
