SELECT race_id, season, round, series, event_name, 'round' AS matched_by
FROM races WHERE season = (SELECT max(season) FROM races) AND round = 1
