WITH -- @current_laps
, -- @dry_reference
, -- @wet_factor
, -- @roster
, -- @slots
SELECT r.race_id, r.driver, w.rain_prob, r.quali_s, f.wet_change_pct,
       CASE WHEN w.rain_prob >= 0.75 THEN r.quali_s + f.wet_change_pct ELSE r.quali_s END AS quali_add_s,
       CASE WHEN w.rain_prob >= 0.75 THEN r.quali_s * (1.0 + f.wet_change_pct / 100.0) ELSE r.quali_s END AS quali_mult_s,
       CASE WHEN w.rain_prob >= 0.75 THEN r.quali_s * 1.05 ELSE r.quali_s END AS quali_flat_s
FROM roster r
LEFT JOIN weather w ON r.race_id = w.race_id
LEFT JOIN wet_factor f ON f.race_id = r.race_id AND f.driver = r.driver
