-- Lowest non-null weighted score per cohort, ties to the lowest index.
WITH s AS (SELECT * FROM {{threshold_sweep}}),
lo AS (SELECT Organisme, AnneePrediction, Precision, min(weighted_score) AS ws FROM s
       GROUP BY Organisme, AnneePrediction, Precision),
b AS (SELECT s.Organisme, s.AnneePrediction, s.Precision, min(s.i) FILTER (WHERE s.weighted_score = lo.ws) AS best_index,
             min(lo.ws) AS weighted_score
      FROM s JOIN lo ON s.Organisme IS NOT DISTINCT FROM lo.Organisme
        AND s.AnneePrediction IS NOT DISTINCT FROM lo.AnneePrediction AND s.Precision IS NOT DISTINCT FROM lo.Precision
      GROUP BY s.Organisme, s.AnneePrediction, s.Precision)
SELECT Organisme, AnneePrediction, Precision, best_index,
       CAST(best_index AS DOUBLE) * CAST(0.02 AS DOUBLE) AS threshold, weighted_score
FROM b
