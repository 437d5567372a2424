WITH -- @current_laps
, -- @dry_reference
, -- @wet_factor
SELECT * FROM wet_factor
