-- Naive sweep: every evaluation row compared with every one of the 51 thresholds.
WITH r AS (SELECT DISTINCT * FROM pupils_g4),
e AS (
  SELECT Organisme, AnneePrediction, Precision,
         CASE WHEN (CAST(IndEchecEcritureExamen AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE IndEchecEcritureExamen END AS y,
         CASE WHEN (CAST(PredictionProbabilite AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE PredictionProbabilite END AS p
  FROM r WHERE TypeDataset = 'Test'),
ev AS (SELECT * FROM e WHERE y IN (0, 1) AND p IS NOT NULL),
g AS (SELECT CAST(i AS INTEGER) AS i, CAST(i AS DOUBLE) * CAST(0.02 AS DOUBLE) AS threshold FROM range(51) t(i)),
c AS (
  SELECT Organisme, AnneePrediction, Precision, i, threshold,
         count(*) FILTER (WHERE y = 0 AND NOT p > threshold) AS tn,
         count(*) FILTER (WHERE y = 0 AND p > threshold) AS fp,
         count(*) FILTER (WHERE y = 1 AND NOT p > threshold) AS fn,
         count(*) FILTER (WHERE y = 1 AND p > threshold) AS tp
  FROM ev CROSS JOIN g GROUP BY Organisme, AnneePrediction, Precision, i, threshold),
m AS (SELECT *, CAST(tp + fn AS DOUBLE) AS pp, CAST(tn + fp AS DOUBLE) AS nn,
             CAST(tp + fn + tn + fp AS DOUBLE) AS n FROM c),
x AS (
  SELECT *,
    CASE WHEN pp > 0 THEN fn / pp END AS fnr,
    CASE WHEN n > 0 THEN (tp + fp) / n END AS predicted_rate,
    CASE WHEN nn > 0 THEN fp / nn END AS fpr,
    CASE WHEN n > 0 THEN (pp * coalesce(2.0 * tp / nullif(2 * tp + fp + fn, 0), 0)
                          + nn * coalesce(2.0 * tn / nullif(2 * tn + fp + fn, 0), 0)) / n END AS f1_weighted,
    CASE WHEN CAST(tp + fp AS DOUBLE) * pp * nn * CAST(tn + fn AS DOUBLE) = 0 THEN 0.0
         ELSE (CAST(tp AS DOUBLE) * tn - CAST(fp AS DOUBLE) * fn)
              / sqrt(CAST(tp + fp AS DOUBLE) * pp * nn * CAST(tn + fn AS DOUBLE)) END AS mcc,
    CASE WHEN n > 0 THEN (tp + tn) / n END AS accuracy,
    CASE WHEN pp > 0 AND nn > 0 THEN (tp / pp + tn / nn) / 2
         WHEN pp > 0 THEN tp / pp WHEN nn > 0 THEN tn / nn END AS balanced_accuracy,
    CASE WHEN pp > 0 THEN (tp + fp) / pp END AS predicted_to_actual
  FROM m)
SELECT Organisme, AnneePrediction, Precision, i, threshold, tn, fp, fn, tp, fnr, predicted_rate, fpr,
       9 * fnr * fnr + predicted_rate * predicted_rate AS weighted_score,
       f1_weighted, mcc, accuracy, balanced_accuracy, predicted_to_actual
FROM x
