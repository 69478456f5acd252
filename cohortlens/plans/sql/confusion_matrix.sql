-- Confusion counts per cohort at 0.5 over distinct labelled test rows.
WITH r AS (SELECT DISTINCT * FROM pupils_g4),
e AS (
  SELECT Organisme, AnneePrediction, Precision,
         CASE WHEN (CAST(IndEchecEcritureExamen AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE IndEchecEcritureExamen END AS y,
         CASE WHEN (CAST(PredictionProbabilite AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE PredictionProbabilite END AS p
  FROM r WHERE TypeDataset = 'Test'),
ev AS (SELECT * FROM e WHERE y IN (0, 1) AND p IS NOT NULL),
c AS (
  SELECT Organisme, AnneePrediction, Precision,
         count(*) FILTER (WHERE y = 0 AND NOT p > 0.5::DOUBLE) AS tn,
         count(*) FILTER (WHERE y = 0 AND p > 0.5::DOUBLE) AS fp,
         count(*) FILTER (WHERE y = 1 AND NOT p > 0.5::DOUBLE) AS fn,
         count(*) FILTER (WHERE y = 1 AND p > 0.5::DOUBLE) AS tp
  FROM ev GROUP BY Organisme, AnneePrediction, Precision)
SELECT Organisme, AnneePrediction, Precision, tn, fp, fn, tp,
       (tp + fn + fp) > 0 AND (tn + fp + fn) > 0 AS valid
FROM c
