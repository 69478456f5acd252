-- Test rows scaled with their cohort's parameters.
WITH f AS (SELECT * FROM {{fit_robust_scaler}} q),
p AS (SELECT Organisme, AnneePrediction, Precision,
         max(center) FILTER (WHERE feature = 'ResultatFinal3eCommuniquer') AS "ResultatFinal3eCommuniquer_c", max(scale) FILTER (WHERE feature = 'ResultatFinal3eCommuniquer') AS "ResultatFinal3eCommuniquer_s",
         max(center) FILTER (WHERE feature = 'ResultatFinal3eLire') AS "ResultatFinal3eLire_c", max(scale) FILTER (WHERE feature = 'ResultatFinal3eLire') AS "ResultatFinal3eLire_s",
         max(center) FILTER (WHERE feature = 'ResultatFinal3eEcrire') AS "ResultatFinal3eEcrire_c", max(scale) FILTER (WHERE feature = 'ResultatFinal3eEcrire') AS "ResultatFinal3eEcrire_s",
         max(center) FILTER (WHERE feature = 'ResultatFinal3eResoudre') AS "ResultatFinal3eResoudre_c", max(scale) FILTER (WHERE feature = 'ResultatFinal3eResoudre') AS "ResultatFinal3eResoudre_s",
         max(center) FILTER (WHERE feature = 'ResultatFinal3eRaisonner') AS "ResultatFinal3eRaisonner_c", max(scale) FILTER (WHERE feature = 'ResultatFinal3eRaisonner') AS "ResultatFinal3eRaisonner_s",
         max(center) FILTER (WHERE feature = 'NbAbsencesMotivees3e') AS "NbAbsencesMotivees3e_c", max(scale) FILTER (WHERE feature = 'NbAbsencesMotivees3e') AS "NbAbsencesMotivees3e_s",
         max(center) FILTER (WHERE feature = 'NbAbsencesNonMotivees3e') AS "NbAbsencesNonMotivees3e_c", max(scale) FILTER (WHERE feature = 'NbAbsencesNonMotivees3e') AS "NbAbsencesNonMotivees3e_s",
         max(center) FILTER (WHERE feature = 'NbRetards3e') AS "NbRetards3e_c", max(scale) FILTER (WHERE feature = 'NbRetards3e') AS "NbRetards3e_s"
       FROM f GROUP BY Organisme, AnneePrediction, Precision)
SELECT t.Fiche, t.Organisme, t.AnneePrediction, t.Precision,
       (CASE WHEN (CAST(t.ResultatFinal3eCommuniquer AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE t.ResultatFinal3eCommuniquer END - p."ResultatFinal3eCommuniquer_c") / p."ResultatFinal3eCommuniquer_s" AS ResultatFinal3eCommuniquer,
       (CASE WHEN (CAST(t.ResultatFinal3eLire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE t.ResultatFinal3eLire END - p."ResultatFinal3eLire_c") / p."ResultatFinal3eLire_s" AS ResultatFinal3eLire,
       (CASE WHEN (CAST(t.ResultatFinal3eEcrire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE t.ResultatFinal3eEcrire END - p."ResultatFinal3eEcrire_c") / p."ResultatFinal3eEcrire_s" AS ResultatFinal3eEcrire,
       (CASE WHEN (CAST(t.ResultatFinal3eResoudre AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE t.ResultatFinal3eResoudre END - p."ResultatFinal3eResoudre_c") / p."ResultatFinal3eResoudre_s" AS ResultatFinal3eResoudre,
       (CASE WHEN (CAST(t.ResultatFinal3eRaisonner AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE t.ResultatFinal3eRaisonner END - p."ResultatFinal3eRaisonner_c") / p."ResultatFinal3eRaisonner_s" AS ResultatFinal3eRaisonner,
       (CASE WHEN (CAST(t.NbAbsencesMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE t.NbAbsencesMotivees3e END - p."NbAbsencesMotivees3e_c") / p."NbAbsencesMotivees3e_s" AS NbAbsencesMotivees3e,
       (CASE WHEN (CAST(t.NbAbsencesNonMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE t.NbAbsencesNonMotivees3e END - p."NbAbsencesNonMotivees3e_c") / p."NbAbsencesNonMotivees3e_s" AS NbAbsencesNonMotivees3e,
       (CASE WHEN (CAST(t.NbRetards3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE t.NbRetards3e END - p."NbRetards3e_c") / p."NbRetards3e_s" AS NbRetards3e
FROM pupils_g4 t LEFT JOIN p ON t.Organisme IS NOT DISTINCT FROM p.Organisme
  AND t.AnneePrediction IS NOT DISTINCT FROM p.AnneePrediction AND t.Precision IS NOT DISTINCT FROM p.Precision
WHERE t.TypeDataset = 'Test'
