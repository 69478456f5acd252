-- Error rates per sensitive group at 0.5, with the fnr gap to the reference value.
WITH r AS (SELECT DISTINCT * FROM pupils_g4),
e AS (
  SELECT Organisme, AnneePrediction, Precision, Sexe, IndFrancophone, IndEHDAA,
         CASE WHEN (CAST(IndEchecEcritureExamen AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE IndEchecEcritureExamen END AS y,
         CASE WHEN (CAST(PredictionProbabilite AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE PredictionProbabilite END AS p
  FROM r WHERE TypeDataset = 'Test'),
ev AS (SELECT * FROM e WHERE y IN (0, 1) AND p IS NOT NULL),
u AS (SELECT Organisme, AnneePrediction, Precision, 'Sexe' AS attribute, Sexe AS group_value, 'M' AS ref, y, p FROM ev
      UNION ALL SELECT Organisme, AnneePrediction, Precision, 'IndFrancophone', CAST(IndFrancophone AS VARCHAR), '1', y, p FROM ev
      UNION ALL SELECT Organisme, AnneePrediction, Precision, 'IndEHDAA', CAST(IndEHDAA AS VARCHAR), '1', y, p FROM ev),
c AS (SELECT Organisme, AnneePrediction, Precision, attribute, group_value, min(ref) AS ref,
             count(*) AS n,
             count(*) FILTER (WHERE y = 0 AND p > 0.5::DOUBLE) AS fp, count(*) FILTER (WHERE y = 0) AS nn,
             count(*) FILTER (WHERE y = 1 AND NOT p > 0.5::DOUBLE) AS fn, count(*) FILTER (WHERE y = 1) AS pp,
             count(*) FILTER (WHERE p > 0.5::DOUBLE) AS predicted
      FROM u GROUP BY Organisme, AnneePrediction, Precision, attribute, group_value),
m AS (SELECT *, CASE WHEN pp > 0 THEN fn * 1.0 / pp END AS fnr, predicted * 1.0 / n AS predicted_rate,
             CASE WHEN nn > 0 THEN fp * 1.0 / nn END AS fpr FROM c)
SELECT a.Organisme, a.AnneePrediction, a.Precision, a.attribute, a.group_value, a.n, a.fnr, a.predicted_rate, a.fpr,
       a.fnr - b.fnr AS fnr_gap
FROM m a LEFT JOIN m b ON a.Organisme IS NOT DISTINCT FROM b.Organisme AND a.AnneePrediction IS NOT DISTINCT FROM b.AnneePrediction
  AND a.Precision IS NOT DISTINCT FROM b.Precision AND a.attribute = b.attribute AND b.group_value = b.ref
