WITH -- @current_laps
, msgs AS (
    SELECT race_id, session,
           NOT (driver IS NOT NULL AND trim(driver) <> '' AND lap_number >= 1
                AND session IN ('FP1', 'FP2', 'FP3', 'Q', 'R') AND (lap_ms IS NULL OR lap_ms > 0)
                AND coalesce(sector1_ms, 0) >= 0 AND coalesce(sector2_ms, 0) >= 0
                AND coalesce(sector3_ms, 0) >= 0 AND coalesce(lap_start_ms, 0) >= 0
                AND coalesce(lap_end_ms, 0) >= 0) AS bad
    FROM laps),
per_session AS (
    SELECT race_id, session, count(*) AS messages,
           count(*) FILTER (WHERE bad) AS bad_messages
    FROM msgs GROUP BY race_id, session),
distinct_msgs AS (SELECT DISTINCT * FROM laps),
per_lap AS (
    SELECT race_id, session, lap_id, count(*) AS n FROM distinct_msgs GROUP BY race_id, session, lap_id),
per_lap_session AS (
    SELECT race_id, session, sum(n) AS distinct_n, count(*) FILTER (WHERE n > 1) AS corrected_laps
    FROM per_lap GROUP BY race_id, session),
cur AS (
    SELECT race_id, session, count(*) AS current_laps,
           count(*) FILTER (WHERE lap_ms IS NULL) AS null_lap_time,
           count(*) FILTER (WHERE sector1_ms IS NULL OR sector2_ms IS NULL OR sector3_ms IS NULL) AS null_any_sector,
           count(*) FILTER (WHERE NOT coalesce(is_accurate, false)) AS not_accurate,
           count(*) FILTER (WHERE position IS NULL) AS null_position,
           count(*) FILTER (WHERE compound IS NULL) AS null_compound
    FROM current_laps GROUP BY race_id, session)
SELECT p.race_id, p.session, p.messages, p.messages - d.distinct_n AS repeated_messages,
       d.corrected_laps, p.bad_messages,
       coalesce(c.current_laps, 0) AS current_laps, coalesce(c.null_lap_time, 0) AS null_lap_time,
       coalesce(c.null_any_sector, 0) AS null_any_sector, coalesce(c.not_accurate, 0) AS not_accurate,
       coalesce(c.null_position, 0) AS null_position, coalesce(c.null_compound, 0) AS null_compound
FROM per_session p
JOIN per_lap_session d ON p.race_id = d.race_id AND p.session = d.session
LEFT JOIN cur c ON p.race_id = c.race_id AND p.session = c.session
