WITH -- @current_laps
, first_race AS (SELECT race_id, season FROM races ORDER BY race_date, race_id LIMIT 1)
SELECT c.* FROM current_laps c JOIN first_race f ON c.race_id = f.race_id AND c.season = f.season
WHERE c.session = 'R'
