-- Stored predictions against the labels before imputation of the predicted year, per cohort of both grades.
WITH r AS (
  SELECT 'ERE4P' AS sujet, Organisme, AnneePrediction, Precision, Fiche, Annee, TypeDataset, Prediction,
         IndEchecEcritureExamenOriginal AS o FROM pupils_g4
  UNION ALL
  SELECT 'ERE6P', Organisme, AnneePrediction, Precision, Fiche, Annee, TypeDataset, Prediction,
         IndEchecEcritureExamenOriginal FROM pupils_g6),
p AS (
  SELECT sujet, Organisme, AnneePrediction, Precision, Fiche, min(Prediction) AS p
  FROM r WHERE TypeDataset = 'Prediction' AND Prediction IN (0, 1)
  GROUP BY ALL HAVING count(DISTINCT Prediction) = 1),
o AS (
  SELECT sujet, Organisme, Annee, Fiche, min(o) AS y
  FROM r WHERE o IN (0, 1) GROUP BY ALL HAVING count(DISTINCT o) = 1),
c AS (
  SELECT p.sujet, p.Organisme, p.AnneePrediction, p.Precision, count(*) AS n_pupils, count(y) AS n_known,
         count(*) FILTER (WHERE y = 0 AND p = 0) AS tn, count(*) FILTER (WHERE y = 0 AND p = 1) AS fp,
         count(*) FILTER (WHERE y = 1 AND p = 0) AS fn, count(*) FILTER (WHERE y = 1 AND p = 1) AS tp
  FROM p LEFT JOIN o ON o.sujet = p.sujet AND o.Organisme = p.Organisme AND o.Annee = p.AnneePrediction AND o.Fiche = p.Fiche
  GROUP BY ALL),
m AS (
  SELECT *, (tp + fn) / nullif(n_known, 0) AS actual_rate, fn / nullif(tp + fn, 0) AS fnr,
         (tp + fp) / nullif(n_known, 0) AS predicted_rate,
         sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn)) AS root FROM c)
SELECT sujet, Organisme, AnneePrediction, Precision, n_pupils, n_known, tn, fp, fn, tp, actual_rate, fnr, predicted_rate,
       9 * fnr * fnr + predicted_rate * predicted_rate AS weighted_score,
       ((tp + fn) * coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0)
        + (tn + fp) * coalesce(2 * tn / nullif(2 * tn + fp + fn, 0), 0)) / nullif(n_known, 0) AS f1_weighted,
       CASE WHEN n_known = 0 THEN NULL WHEN root = 0 THEN 0 ELSE (tp::DOUBLE * tn - fp::DOUBLE * fn) / root END AS mcc,
       CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN (tp / (tp + fn) + tn / (tn + fp)) / 2
            WHEN tp + fn > 0 THEN tp / (tp + fn) WHEN tn + fp > 0 THEN tn / (tn + fp) END AS balanced_accuracy
FROM m
