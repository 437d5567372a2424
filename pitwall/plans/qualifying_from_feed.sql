WITH -- @current_laps
, -- @roster
, feed AS (SELECT race_id, driver, min(lap_ms) / 1000.0 AS feed_s FROM current_laps WHERE session = 'Q' GROUP BY ALL)
SELECT race_id, driver, feed_s, quali_s AS typed_s, quali_s - feed_s AS diff_s, coalesce(feed_s, quali_s) AS quali_s,
       CAST(row_number() OVER (PARTITION BY race_id ORDER BY coalesce(feed_s, quali_s) NULLS LAST, driver) AS INTEGER) AS quali_pos
FROM feed FULL JOIN roster USING (race_id, driver)
