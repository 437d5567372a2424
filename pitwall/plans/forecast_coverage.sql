WITH -- @slots
, per_race AS (
    SELECT r.race_id, r.series, r.season, w.is_fallback, w.rain_prob,
           (SELECT count(*) FROM forecasts f WHERE f.race_id = r.race_id) AS fetches,
           (SELECT count(*) FROM forecasts f WHERE f.race_id = r.race_id
              AND NOT (f.payload IS NOT NULL AND json_valid(f.payload)
                       AND coalesce(json_type(f.payload, '$.list') = 'ARRAY', false))) AS unusable
    FROM races r JOIN weather w ON r.race_id = w.race_id)
SELECT series, season, count(*) AS races,
       count(*) FILTER (WHERE NOT is_fallback) AS covered,
       count(*) FILTER (WHERE is_fallback) AS fallback,
       count(*) FILTER (WHERE fetches = 0) AS no_fetch,
       CAST(sum(unusable) AS BIGINT) AS unusable_fetches,
       count(*) FILTER (WHERE NOT is_fallback AND rain_prob >= 0.75) AS wet_forecasts
FROM per_race GROUP BY series, season
