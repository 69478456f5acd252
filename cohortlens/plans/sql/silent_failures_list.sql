-- Failing test pupils the model (probability <= 0.5) or the marks (zone 3) miss.
WITH z AS (SELECT DISTINCT * FROM {{parts/grade4_zoned_rows}} q WHERE TypeDataset = 'Test'),
e AS (SELECT *, CASE WHEN (CAST(PredictionProbabilite AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE PredictionProbabilite END AS probability FROM z),
f AS (SELECT Fiche, Organisme, AnneePrediction, Precision, Ecole, mark, probability,
             probability <= 0.5::DOUBLE AS missed_by_model, coalesce(zone_open = 'zone_3', false) AS missed_by_marks
      FROM e WHERE label = 1 AND probability IS NOT NULL)
SELECT * FROM f WHERE missed_by_model OR missed_by_marks
