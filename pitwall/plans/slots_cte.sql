usable AS (
    SELECT * FROM forecasts
    WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload, '$.list') = 'ARRAY'),
slot_index AS (
    SELECT fetch_id, race_id, fetched_at, payload,
           unnest(range(CAST(json_array_length(payload, '$.list') AS BIGINT))) AS i
    FROM usable),
slots AS (
    SELECT fetch_id, race_id, fetched_at, CAST(i AS INTEGER) AS slot_pos,
           json_extract_string(payload, '$.list[' || i || '].dt_txt') AS slot_time,
           CAST(json_extract(payload, '$.list[' || i || '].pop') AS DOUBLE) AS pop,
           CAST(json_extract(payload, '$.list[' || i || '].main.temp') AS DOUBLE) AS temp_c
    FROM slot_index),
weather AS (
    SELECT r.race_id, b.fetch_id,
           CASE WHEN b.fetch_id IS NULL THEN 0.0 ELSE coalesce(b.pop, 0.0) END AS rain_prob,
           CASE WHEN b.fetch_id IS NULL THEN r.default_temp_c ELSE b.temp_c END AS temp_c,
           b.fetch_id IS NULL AS is_fallback
    FROM races r LEFT JOIN (
        SELECT * FROM (
            SELECT s.*, row_number() OVER (PARTITION BY s.race_id
                                           ORDER BY s.fetched_at DESC, s.fetch_id DESC, s.slot_pos) AS rk
            FROM slots s JOIN races r2 ON s.race_id = r2.race_id AND s.slot_time = r2.race_start) AS c
        WHERE rk = 1) AS b ON b.race_id = r.race_id)
