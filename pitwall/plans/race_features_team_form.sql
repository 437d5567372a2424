WITH -- @all_inputs
, adj AS (
    SELECT *, CASE WHEN rain_prob >= 0.75 THEN quali_s + wet_change_pct ELSE quali_s END AS quali_adj_s
    FROM inputs)
SELECT race_id, driver, quali_adj_s, rain_prob, temp_c, team_score, label_complete_s AS label
FROM adj
WHERE quali_s IS NOT NULL AND wet_change_pct IS NOT NULL AND team IS NOT NULL AND team_score IS NOT NULL
  AND total_sector_s IS NOT NULL AND label_complete_s IS NOT NULL AND quali_adj_s IS NOT NULL
