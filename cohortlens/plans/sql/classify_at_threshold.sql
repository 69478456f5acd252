-- Strict 0/1 prediction at 0.5 of every scored row.
SELECT Fiche, Organisme, AnneePrediction, Precision,
       CASE WHEN (CAST(PredictionProbabilite AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE PredictionProbabilite END AS probability,
       CASE WHEN NOT (CAST(PredictionProbabilite AS VARCHAR) IN ('nan', '-nan')) AND PredictionProbabilite > 0.5::DOUBLE THEN 1 ELSE 0 END::INTEGER AS predicted
FROM pupils_g4 WHERE TypeDataset IS NOT NULL
