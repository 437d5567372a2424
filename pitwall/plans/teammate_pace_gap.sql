WITH -- @current_laps
, -- @clean_air
, teams AS (
    SELECT race_id, upper(trim(driver)) AS driver,
           CASE WHEN count(DISTINCT lower(trim(team))) = 1 AND count(team) = count(*)
                THEN min(lower(trim(team))) END AS team
    FROM entries GROUP BY race_id, upper(trim(driver))),
paced AS (
    SELECT p.race_id, t.team, p.driver, p.pace_s
    FROM pace_km p JOIN teams t ON t.race_id = p.race_id AND t.driver = p.driver
    WHERE p.pace_s IS NOT NULL AND t.team IS NOT NULL),
w AS (
    SELECT *, min(pace_s) OVER (PARTITION BY race_id, team) AS team_best_s,
           count(*) OVER (PARTITION BY race_id, team) AS team_drivers
    FROM paced)
SELECT race_id, team, driver, pace_s, team_best_s, pace_s - team_best_s AS gap_s, team_drivers,
       (pace_s - team_best_s) / nullif(team_best_s, 0) * 100 AS gap_pct
FROM w WHERE team_drivers > 1
