WITH -- @slots
, judged AS (
    SELECT w.race_id, w.rain_prob, w.temp_c, r.conditions, p.air_temp_c,
           CASE WHEN r.conditions IN ('wet', 'mixed') THEN true WHEN r.conditions = 'dry' THEN false END AS rained
    FROM weather w JOIN races r ON r.race_id = w.race_id LEFT JOIN race_reports p ON p.race_id = w.race_id
    WHERE NOT w.is_fallback)
SELECT race_id, rain_prob, temp_c, conditions, rained, rain_prob >= 0.75 AS called_wet,
       rain_prob - CAST(rained AS DOUBLE) AS rain_error, air_temp_c, temp_c - air_temp_c AS temp_error_c
FROM judged
