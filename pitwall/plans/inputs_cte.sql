hist_stats AS (
    SELECT race_id, driver,
           avg(CASE WHEN lap_ms IS NOT NULL AND sector1_ms IS NOT NULL AND sector2_ms IS NOT NULL
                         AND sector3_ms IS NOT NULL THEN sector1_ms END) / 1000.0 AS s1_s,
           avg(CASE WHEN lap_ms IS NOT NULL AND sector1_ms IS NOT NULL AND sector2_ms IS NOT NULL
                         AND sector3_ms IS NOT NULL THEN sector2_ms END) / 1000.0 AS s2_s,
           avg(CASE WHEN lap_ms IS NOT NULL AND sector1_ms IS NOT NULL AND sector2_ms IS NOT NULL
                         AND sector3_ms IS NOT NULL THEN sector3_ms END) / 1000.0 AS s3_s,
           avg(CASE WHEN lap_ms IS NOT NULL AND sector1_ms IS NOT NULL AND sector2_ms IS NOT NULL
                         AND sector3_ms IS NOT NULL THEN lap_ms END) / 1000.0 AS label_complete_s,
           avg(lap_ms) / 1000.0 AS label_lap_s,
           count(*) FILTER (WHERE lap_ms IS NOT NULL AND sector1_ms IS NOT NULL AND sector2_ms IS NOT NULL
                            AND sector3_ms IS NOT NULL) > 0 AS has_complete
    FROM current_laps WHERE session = 'R' GROUP BY race_id, driver),
inputs AS (
    SELECT r.race_id, r.driver, h.history_race_id, coalesce(st.has_complete, false) AS has_history,
           r.quali_s, st.s1_s, st.s2_s, st.s3_s, st.s1_s + st.s2_s + st.s3_s AS total_sector_s,
           st.label_complete_s, st.label_lap_s, p.pace_s, p.pace_s_per_km, ds.team, ds.team_score,
           wf.wet_change_pct, pc.position_change, w.rain_prob, w.temp_c, w.is_fallback
    FROM roster r
    JOIN history_map h ON h.race_id = r.race_id
    LEFT JOIN hist_stats st ON st.race_id = h.history_race_id AND st.driver = r.driver
    LEFT JOIN pace_km p ON p.race_id = h.history_race_id AND p.driver = r.driver
    LEFT JOIN driver_scores ds ON ds.race_id = r.race_id AND ds.driver = r.driver
    LEFT JOIN wet_factor wf ON wf.race_id = r.race_id AND wf.driver = r.driver
    LEFT JOIN pos_change pc ON pc.race_id = r.race_id AND pc.driver = r.driver
    LEFT JOIN weather w ON w.race_id = r.race_id)
