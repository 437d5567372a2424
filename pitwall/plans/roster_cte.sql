roster AS (
    SELECT race_id, upper(trim(driver)) AS driver,
           min(CASE WHEN isnan(quali_s) OR quali_s <= 0 THEN NULL ELSE quali_s END) AS quali_s,
           count(*) AS n_rows
    FROM qualifying
    WHERE upper(trim(driver)) <> ''
    GROUP BY race_id, upper(trim(driver)))
