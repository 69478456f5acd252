-- Latest delivery per pupil, cohort and method: latest scored_at, then highest score_id.
WITH d AS (SELECT DISTINCT * FROM model_scores),
r AS (SELECT *, row_number() OVER (PARTITION BY sujet, Organisme, AnneePrediction, Precision, Fiche, methode
                                   ORDER BY scored_at DESC, score_id DESC) AS rn,
             count(*) OVER (PARTITION BY sujet, Organisme, AnneePrediction, Precision, Fiche, methode) AS n_deliveries
      FROM d)
SELECT sujet, Organisme, AnneePrediction, Precision, Fiche, methode, score_id, run_no,
       CAST(scored_at AS TIMESTAMP) AS scored_at,
       CASE WHEN (CAST(PredictionProbabilite AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE PredictionProbabilite END AS probability, n_deliveries
FROM r WHERE rn = 1
