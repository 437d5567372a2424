WITH -- @all_inputs
SELECT race_id, count(*) AS roster, count(quali_s) AS with_quali,
       count(*) FILTER (WHERE has_history) AS with_history, count(label_lap_s) AS with_label_lap,
       count(team) AS with_team, count(team_score) AS with_team_score,
       count(wet_change_pct) AS with_wet_factor, count(pace_s) AS with_clean_air_pace,
       count(position_change) AS with_position_change, bool_or(is_fallback) AS is_fallback
FROM inputs GROUP BY race_id
