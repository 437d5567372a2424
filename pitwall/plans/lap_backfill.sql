WITH -- @current_laps
SELECT * FROM current_laps
WHERE season BETWEEN (SELECT max(season) - 1 FROM laps) AND (SELECT max(season) FROM laps)
