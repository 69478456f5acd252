-- The nine metrics per cohort at 0.5, computed from the confusion counts.
WITH r AS (SELECT DISTINCT * FROM pupils_g4),
e AS (
  SELECT Organisme, AnneePrediction, Precision,
         CASE WHEN (CAST(IndEchecEcritureExamen AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE IndEchecEcritureExamen END AS y,
         CASE WHEN (CAST(PredictionProbabilite AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE PredictionProbabilite END AS p
  FROM r WHERE TypeDataset = 'Test'),
ev AS (SELECT * FROM e WHERE y IN (0, 1) AND p IS NOT NULL),
c AS (
  SELECT Organisme, AnneePrediction, Precision,
         count(*) FILTER (WHERE y = 0 AND NOT p > 0.5::DOUBLE)::DOUBLE AS tn,
         count(*) FILTER (WHERE y = 0 AND p > 0.5::DOUBLE)::DOUBLE AS fp,
         count(*) FILTER (WHERE y = 1 AND NOT p > 0.5::DOUBLE)::DOUBLE AS fn,
         count(*) FILTER (WHERE y = 1 AND p > 0.5::DOUBLE)::DOUBLE AS tp
  FROM ev GROUP BY Organisme, AnneePrediction, Precision),
m AS (SELECT *, tp + fn AS pp, tn + fp AS nn, tp + fn + tn + fp AS n FROM c),
x AS (
  SELECT *,
    CASE WHEN pp > 0 THEN fn / pp END AS fnr,
    CASE WHEN n > 0 THEN (tp + fp) / n END AS predicted_rate,
    CASE WHEN nn > 0 THEN fp / nn END AS fpr,
    CASE WHEN n > 0 THEN (pp * coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0)
                          + nn * coalesce(2 * tn / nullif(2 * tn + fp + fn, 0), 0)) / n END AS f1_weighted,
    CASE WHEN (tp + fp) * pp * nn * (tn + fn) = 0 THEN 0.0
         ELSE (tp * tn - fp * fn) / sqrt((tp + fp) * pp * nn * (tn + fn)) END AS mcc,
    CASE WHEN n > 0 THEN (tp + tn) / n END AS accuracy,
    CASE WHEN pp > 0 AND nn > 0 THEN (tp / pp + tn / nn) / 2
         WHEN pp > 0 THEN tp / pp WHEN nn > 0 THEN tn / nn END AS balanced_accuracy,
    CASE WHEN pp > 0 THEN (tp + fp) / pp END AS predicted_to_actual
  FROM m)
SELECT Organisme, AnneePrediction, Precision, fnr, predicted_rate, fpr,
       9 * fnr * fnr + predicted_rate * predicted_rate AS weighted_score,
       f1_weighted, mcc, accuracy, balanced_accuracy, predicted_to_actual
FROM x
