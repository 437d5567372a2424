valid AS (
    SELECT * FROM current_laps
    WHERE session = 'R' AND lap_number > 1 AND coalesce(is_accurate, false)),
compound_counts AS (
    SELECT race_id, compound, count(*) AS n FROM valid WHERE compound IS NOT NULL GROUP BY race_id, compound),
modes AS (
    SELECT race_id, compound, n AS compound_laps FROM (
        SELECT *, row_number() OVER (PARTITION BY race_id ORDER BY n DESC, compound) AS rk
        FROM compound_counts) AS r
    WHERE rk = 1),
candidates AS (
    SELECT v.* FROM valid v JOIN modes m ON v.race_id = m.race_id AND v.compound = m.compound
    WHERE v.lap_end_ms IS NOT NULL AND v.position IS NOT NULL),
clean AS (
    SELECT a.* FROM candidates a
    WHERE NOT EXISTS (
        SELECT 1 FROM candidates b
        WHERE b.race_id = a.race_id AND b.lap_start_ms = a.lap_start_ms AND b.position = a.position - 1)),
pace AS (
    SELECT c.race_id, c.driver, min(c.compound) AS compound, count(*) AS clean_laps,
           avg(c.lap_ms) / 1000.0 AS pace_s
    FROM clean c GROUP BY c.race_id, c.driver),
pace_km AS (
    SELECT p.*, p.pace_s / nullif(r.track_km, 0) AS pace_s_per_km
    FROM pace p LEFT JOIN races r ON p.race_id = r.race_id)
