-- Failure probability of prediction rows under the given logistic model.
WITH x AS (SELECT Fiche, Organisme, AnneePrediction, Precision,
                  4.0 - 0.06 * CASE WHEN (CAST(ResultatFinal3eEcrire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eEcrire END
                      - 0.02 * CASE WHEN (CAST(ResultatFinal3eLire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eLire END
                      + 0.05 * CASE WHEN (CAST(NbAbsencesNonMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesNonMotivees3e END AS z
           FROM pupils_g4 WHERE TypeDataset = 'Prediction')
SELECT Fiche, Organisme, AnneePrediction, Precision, 1.0 / (1.0 + exp(-z)) AS probability FROM x
