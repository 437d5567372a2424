WITH -- @current_laps
, -- @dry_reference
SELECT * FROM wet_idx
