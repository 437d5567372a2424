WITH -- @current_laps
, -- @dry_reference
SELECT driver, wet_mean_s, dry_mean_s, delta_s, wet_change_pct FROM wet_idx
WHERE wet_race_id = (SELECT min(wet_race_id) FROM dry_ref)
