team_pts AS (
    SELECT race_id, lower(trim(team)) AS team, max(points) AS points
    FROM team_points GROUP BY race_id, lower(trim(team))),
team_scores AS (
    SELECT race_id, team, points,
           points / nullif(max(points) OVER (PARTITION BY race_id), 0) AS team_score
    FROM team_pts),
driver_team AS (
    SELECT race_id, upper(trim(driver)) AS driver,
           CASE WHEN count(DISTINCT lower(trim(team))) = 1 AND count(team) = count(*)
                THEN min(lower(trim(team))) END AS team
    FROM entries GROUP BY race_id, upper(trim(driver))),
driver_scores AS (
    SELECT r.race_id, r.driver, d.team, s.team_score
    FROM roster r
    LEFT JOIN driver_team d ON r.race_id = d.race_id AND r.driver = d.driver
    LEFT JOIN team_scores s ON s.race_id = r.race_id AND s.team = d.team)
