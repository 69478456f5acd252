-- Client and year pairs of both grades on default, single or conflicting configuration.
WITH p AS (SELECT IdClient, AnneePrediction, count(*) AS n_pupil_rows FROM (
             SELECT IdClient, AnneePrediction FROM pupils_g4 UNION ALL SELECT IdClient, AnneePrediction FROM pupils_g6) u
           WHERE IdClient IS NOT NULL GROUP BY IdClient, AnneePrediction),
d AS (SELECT *, count(*) AS n FROM client_config GROUP BY ALL),
k AS (SELECT IdClient, Annee, sum(n) AS n_config_rows, count(*) AS versions FROM d GROUP BY IdClient, Annee)
SELECT p.IdClient, p.AnneePrediction, p.n_pupil_rows, CAST(coalesce(k.n_config_rows, 0) AS BIGINT) AS n_config_rows,
       CASE WHEN k.n_config_rows IS NULL THEN 'default' WHEN k.versions = 1 THEN 'single' ELSE 'conflict' END AS status
FROM p LEFT JOIN k ON p.IdClient = k.IdClient AND p.AnneePrediction = k.Annee
