dry_ref AS (
    SELECT wet_race_id, dry_race_id FROM (
        SELECT w.race_id AS wet_race_id, d.race_id AS dry_race_id,
               row_number() OVER (PARTITION BY w.race_id ORDER BY d.race_date DESC, d.race_id DESC) AS rk
        FROM races w JOIN races d
          ON d.series = w.series AND d.circuit_id = w.circuit_id AND d.race_date < w.race_date
        WHERE w.conditions = 'wet' AND d.conditions = 'dry') AS r
    WHERE rk = 1),
race_means AS (
    SELECT race_id, driver, avg(lap_ms) / 1000.0 AS mean_s
    FROM current_laps WHERE session = 'R' AND lap_ms IS NOT NULL GROUP BY race_id, driver),
wet_idx AS (
    SELECT p.wet_race_id, p.dry_race_id, w.driver, w.mean_s AS wet_mean_s, d.mean_s AS dry_mean_s,
           w.mean_s - d.mean_s AS delta_s,
           (w.mean_s - d.mean_s) / nullif(d.mean_s, 0) * 100 AS wet_change_pct
    FROM dry_ref p
    JOIN race_means w ON w.race_id = p.wet_race_id
    JOIN race_means d ON d.race_id = p.dry_race_id AND d.driver = w.driver)
