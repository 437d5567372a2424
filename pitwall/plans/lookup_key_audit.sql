WITH e AS (SELECT race_id, upper(trim(driver)) AS k, CAST(lower(trim(team)) AS VARCHAR) AS v FROM entries),
t AS (SELECT race_id, lower(trim(team)) AS k, points AS v FROM team_points),
q AS (SELECT race_id, upper(trim(driver)) AS k,
             CASE WHEN isnan(quali_s) OR quali_s <= 0 THEN NULL ELSE quali_s END AS v FROM qualifying),
audit AS (
    SELECT 'entries' AS source_table, race_id, k AS key_value, count(*) AS n_rows,
           count(DISTINCT v) + max(CASE WHEN v IS NULL THEN 1 ELSE 0 END) AS n_values
    FROM e GROUP BY race_id, k HAVING count(*) > 1
    UNION ALL
    SELECT 'team_points', race_id, k, count(*),
           count(DISTINCT v) + max(CASE WHEN v IS NULL THEN 1 ELSE 0 END)
    FROM t GROUP BY race_id, k HAVING count(*) > 1
    UNION ALL
    SELECT 'qualifying', race_id, k, count(*),
           count(DISTINCT v) + max(CASE WHEN v IS NULL THEN 1 ELSE 0 END)
    FROM q GROUP BY race_id, k HAVING count(*) > 1)
SELECT source_table, race_id, key_value, n_rows, CAST(n_values AS BIGINT) AS n_values, n_values > 1 AS conflict
FROM audit
