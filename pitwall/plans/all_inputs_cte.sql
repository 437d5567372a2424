-- @current_laps
, -- @clean_air
, -- @dry_reference
, -- @wet_factor
, -- @roster
, -- @teams
, -- @position
, -- @slots
, -- @history_map
, -- @inputs
