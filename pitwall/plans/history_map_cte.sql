history_map AS (
    SELECT race_id, history_race_id, series, circuit_id, season FROM (
        SELECT t.race_id, h.race_id AS history_race_id, t.series, t.circuit_id, t.season,
               row_number() OVER (PARTITION BY t.race_id ORDER BY h.race_date DESC, h.race_id DESC) AS rk
        FROM races t JOIN races h
          ON h.series = t.series AND h.circuit_id = t.circuit_id AND h.season = t.season - 1) AS r
    WHERE rk = 1)
