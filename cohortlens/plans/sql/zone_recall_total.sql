-- Real failures and those predicted at 0.5, per organisation and in total.
WITH r AS (SELECT DISTINCT * FROM pupils_g4),
e AS (
  SELECT Organisme,
         CASE WHEN (CAST(IndEchecEcritureExamen AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE IndEchecEcritureExamen END AS y,
         CASE WHEN (CAST(PredictionProbabilite AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE PredictionProbabilite END AS p
  FROM r WHERE TypeDataset = 'Test'),
f AS (SELECT * FROM e WHERE y IN (0, 1) AND p IS NOT NULL),
g AS (SELECT Organisme, grouping(Organisme) = 1 AS is_total, count(*) FILTER (WHERE y = 1) AS actual,
             count(*) FILTER (WHERE y = 1 AND p > 0.5::DOUBLE) AS predicted
      FROM f GROUP BY GROUPING SETS ((Organisme), ()))
SELECT Organisme, is_total, actual, predicted,
       CASE WHEN actual > 0 THEN predicted * 100.0 / actual ELSE 0.0 END AS percent
FROM g
