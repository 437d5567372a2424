wet_factor AS (
    SELECT race_id, driver, source_race_id, wet_change_pct FROM (
        SELECT t.race_id, w.driver, w.wet_race_id AS source_race_id, w.wet_change_pct,
               row_number() OVER (PARTITION BY t.race_id, w.driver
                                  ORDER BY wr.race_date DESC, w.wet_race_id DESC) AS rk
        FROM races t
        JOIN races wr ON wr.series = t.series AND wr.race_date < t.race_date
        JOIN wet_idx w ON w.wet_race_id = wr.race_id) AS r
    WHERE rk = 1)
