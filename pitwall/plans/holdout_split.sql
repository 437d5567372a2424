WITH -- @all_inputs
, adj AS (
    SELECT *, CASE WHEN rain_prob >= 0.75 THEN quali_s * (1.0 + wet_change_pct / 100.0) ELSE quali_s END AS quali_adj_s
    FROM inputs WHERE has_history),
ordered AS (
    SELECT race_id, driver, label_complete_s AS label,
           count(label_complete_s) OVER (PARTITION BY race_id) AS n,
           row_number() OVER (PARTITION BY race_id
                              ORDER BY CASE WHEN label_complete_s IS NULL THEN 1 ELSE 0 END,
                                       md5('37:' || CAST(race_id AS VARCHAR) || ':' || driver), driver) AS rk
    FROM adj)
SELECT race_id, driver, CASE WHEN label IS NOT NULL THEN rk <= (n * 30 + 99) // 100 END AS is_test
FROM ordered
