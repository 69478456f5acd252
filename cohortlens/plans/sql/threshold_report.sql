-- Weighted score, band flags and the best index marker at every grid index.
WITH s AS (SELECT * FROM {{threshold_sweep}}),
b AS (SELECT * FROM {{best_threshold}})
SELECT s.Organisme, s.AnneePrediction, s.Precision, s.i, s.threshold, s.weighted_score,
       coalesce(s.predicted_to_actual BETWEEN 1 AND 1.5, false) AS in_ratio_band,
       coalesce(s.fnr BETWEEN 0.05 AND 0.3 AND s.predicted_rate BETWEEN 0.05 AND 0.3
                AND s.fpr BETWEEN 0.05 AND 0.3, false) AS in_rate_band,
       coalesce(s.balanced_accuracy >= 0.7 AND s.mcc >= 0.3, false) AS in_quality_band,
       coalesce(s.i = b.best_index, false) AS is_best
FROM s JOIN b ON s.Organisme IS NOT DISTINCT FROM b.Organisme
  AND s.AnneePrediction IS NOT DISTINCT FROM b.AnneePrediction AND s.Precision IS NOT DISTINCT FROM b.Precision
