pos_change AS (
    SELECT t.race_id, res.driver, count(*) AS races_counted,
           avg(res.grid_pos - res.finish_pos) AS position_change
    FROM races t
    JOIN races p ON p.series = t.series AND p.circuit_id = t.circuit_id AND p.race_date < t.race_date
    JOIN (SELECT DISTINCT * FROM results) AS res ON res.race_id = p.race_id
    WHERE res.grid_pos >= 1 AND res.finish_pos IS NOT NULL
    GROUP BY t.race_id, res.driver)
