WITH -- @current_laps
SELECT * FROM current_laps
