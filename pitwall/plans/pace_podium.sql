WITH -- @current_laps
, -- @clean_air
, board AS (
    SELECT race_id,
           CAST(row_number() OVER (PARTITION BY race_id ORDER BY pace_s_per_km ASC NULLS LAST,
                                   pace_s ASC NULLS LAST, driver) AS INTEGER) AS pace_rank,
           driver, pace_s
    FROM pace_km),
ms AS (SELECT *, CAST(floor(round(pace_s * 1000, 6) + 0.5) AS BIGINT) AS ms FROM board WHERE pace_rank <= 3)
SELECT race_id, pace_rank, driver, pace_s,
       'P' || pace_rank || ': ' || driver || ' ' ||
       CASE WHEN pace_s IS NULL THEN 'no time'
            ELSE CAST(ms // 1000 AS VARCHAR) || '.' || lpad(CAST(ms % 1000 AS VARCHAR), 3, '0') || ' s' END AS label
FROM ms
