-- Count, mean, quartiles and range of every numeric feature per cohort, on distinct rows.
WITH r AS (SELECT DISTINCT * FROM pupils_g4)
SELECT Organisme, AnneePrediction, Precision, 'Age30Septembre' AS feature, count(CASE WHEN (CAST(CAST(Age30Septembre AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(Age30Septembre AS DOUBLE) END) AS n_values, count(*) - count(CASE WHEN (CAST(CAST(Age30Septembre AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(Age30Septembre AS DOUBLE) END) AS n_missing, avg(CASE WHEN (CAST(CAST(Age30Septembre AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(Age30Septembre AS DOUBLE) END) AS mean, min(CASE WHEN (CAST(CAST(Age30Septembre AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(Age30Septembre AS DOUBLE) END) AS min, quantile_cont(CASE WHEN (CAST(CAST(Age30Septembre AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(Age30Septembre AS DOUBLE) END, 0.25) AS q1, quantile_cont(CASE WHEN (CAST(CAST(Age30Septembre AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(Age30Septembre AS DOUBLE) END, 0.5) AS median, quantile_cont(CASE WHEN (CAST(CAST(Age30Septembre AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(Age30Septembre AS DOUBLE) END, 0.75) AS q3, max(CASE WHEN (CAST(CAST(Age30Septembre AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(Age30Septembre AS DOUBLE) END) AS max FROM r GROUP BY Organisme, AnneePrediction, Precision
UNION ALL
SELECT Organisme, AnneePrediction, Precision, 'IndFrancophone' AS feature, count(CASE WHEN (CAST(CAST(IndFrancophone AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(IndFrancophone AS DOUBLE) END) AS n_values, count(*) - count(CASE WHEN (CAST(CAST(IndFrancophone AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(IndFrancophone AS DOUBLE) END) AS n_missing, avg(CASE WHEN (CAST(CAST(IndFrancophone AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(IndFrancophone AS DOUBLE) END) AS mean, min(CASE WHEN (CAST(CAST(IndFrancophone AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(IndFrancophone AS DOUBLE) END) AS min, quantile_cont(CASE WHEN (CAST(CAST(IndFrancophone AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(IndFrancophone AS DOUBLE) END, 0.25) AS q1, quantile_cont(CASE WHEN (CAST(CAST(IndFrancophone AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(IndFrancophone AS DOUBLE) END, 0.5) AS median, quantile_cont(CASE WHEN (CAST(CAST(IndFrancophone AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(IndFrancophone AS DOUBLE) END, 0.75) AS q3, max(CASE WHEN (CAST(CAST(IndFrancophone AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(IndFrancophone AS DOUBLE) END) AS max FROM r GROUP BY Organisme, AnneePrediction, Precision
UNION ALL
SELECT Organisme, AnneePrediction, Precision, 'IndEHDAA' AS feature, count(CASE WHEN (CAST(CAST(IndEHDAA AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(IndEHDAA AS DOUBLE) END) AS n_values, count(*) - count(CASE WHEN (CAST(CAST(IndEHDAA AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(IndEHDAA AS DOUBLE) END) AS n_missing, avg(CASE WHEN (CAST(CAST(IndEHDAA AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(IndEHDAA AS DOUBLE) END) AS mean, min(CASE WHEN (CAST(CAST(IndEHDAA AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(IndEHDAA AS DOUBLE) END) AS min, quantile_cont(CASE WHEN (CAST(CAST(IndEHDAA AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(IndEHDAA AS DOUBLE) END, 0.25) AS q1, quantile_cont(CASE WHEN (CAST(CAST(IndEHDAA AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(IndEHDAA AS DOUBLE) END, 0.5) AS median, quantile_cont(CASE WHEN (CAST(CAST(IndEHDAA AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(IndEHDAA AS DOUBLE) END, 0.75) AS q3, max(CASE WHEN (CAST(CAST(IndEHDAA AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(IndEHDAA AS DOUBLE) END) AS max FROM r GROUP BY Organisme, AnneePrediction, Precision
UNION ALL
SELECT Organisme, AnneePrediction, Precision, 'IndPlanIntervention' AS feature, count(CASE WHEN (CAST(CAST(IndPlanIntervention AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(IndPlanIntervention AS DOUBLE) END) AS n_values, count(*) - count(CASE WHEN (CAST(CAST(IndPlanIntervention AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(IndPlanIntervention AS DOUBLE) END) AS n_missing, avg(CASE WHEN (CAST(CAST(IndPlanIntervention AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(IndPlanIntervention AS DOUBLE) END) AS mean, min(CASE WHEN (CAST(CAST(IndPlanIntervention AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(IndPlanIntervention AS DOUBLE) END) AS min, quantile_cont(CASE WHEN (CAST(CAST(IndPlanIntervention AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(IndPlanIntervention AS DOUBLE) END, 0.25) AS q1, quantile_cont(CASE WHEN (CAST(CAST(IndPlanIntervention AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(IndPlanIntervention AS DOUBLE) END, 0.5) AS median, quantile_cont(CASE WHEN (CAST(CAST(IndPlanIntervention AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(IndPlanIntervention AS DOUBLE) END, 0.75) AS q3, max(CASE WHEN (CAST(CAST(IndPlanIntervention AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(IndPlanIntervention AS DOUBLE) END) AS max FROM r GROUP BY Organisme, AnneePrediction, Precision
UNION ALL
SELECT Organisme, AnneePrediction, Precision, 'ResultatFinal3eCommuniquer' AS feature, count(CASE WHEN (CAST(CAST(ResultatFinal3eCommuniquer AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(ResultatFinal3eCommuniquer AS DOUBLE) END) AS n_values, count(*) - count(CASE WHEN (CAST(CAST(ResultatFinal3eCommuniquer AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(ResultatFinal3eCommuniquer AS DOUBLE) END) AS n_missing, avg(CASE WHEN (CAST(CAST(ResultatFinal3eCommuniquer AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(ResultatFinal3eCommuniquer AS DOUBLE) END) AS mean, min(CASE WHEN (CAST(CAST(ResultatFinal3eCommuniquer AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(ResultatFinal3eCommuniquer AS DOUBLE) END) AS min, quantile_cont(CASE WHEN (CAST(CAST(ResultatFinal3eCommuniquer AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(ResultatFinal3eCommuniquer AS DOUBLE) END, 0.25) AS q1, quantile_cont(CASE WHEN (CAST(CAST(ResultatFinal3eCommuniquer AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(ResultatFinal3eCommuniquer AS DOUBLE) END, 0.5) AS median, quantile_cont(CASE WHEN (CAST(CAST(ResultatFinal3eCommuniquer AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(ResultatFinal3eCommuniquer AS DOUBLE) END, 0.75) AS q3, max(CASE WHEN (CAST(CAST(ResultatFinal3eCommuniquer AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(ResultatFinal3eCommuniquer AS DOUBLE) END) AS max FROM r GROUP BY Organisme, AnneePrediction, Precision
UNION ALL
SELECT Organisme, AnneePrediction, Precision, 'ResultatFinal3eLire' AS feature, count(CASE WHEN (CAST(CAST(ResultatFinal3eLire AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(ResultatFinal3eLire AS DOUBLE) END) AS n_values, count(*) - count(CASE WHEN (CAST(CAST(ResultatFinal3eLire AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(ResultatFinal3eLire AS DOUBLE) END) AS n_missing, avg(CASE WHEN (CAST(CAST(ResultatFinal3eLire AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(ResultatFinal3eLire AS DOUBLE) END) AS mean, min(CASE WHEN (CAST(CAST(ResultatFinal3eLire AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(ResultatFinal3eLire AS DOUBLE) END) AS min, quantile_cont(CASE WHEN (CAST(CAST(ResultatFinal3eLire AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(ResultatFinal3eLire AS DOUBLE) END, 0.25) AS q1, quantile_cont(CASE WHEN (CAST(CAST(ResultatFinal3eLire AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(ResultatFinal3eLire AS DOUBLE) END, 0.5) AS median, quantile_cont(CASE WHEN (CAST(CAST(ResultatFinal3eLire AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(ResultatFinal3eLire AS DOUBLE) END, 0.75) AS q3, max(CASE WHEN (CAST(CAST(ResultatFinal3eLire AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(ResultatFinal3eLire AS DOUBLE) END) AS max FROM r GROUP BY Organisme, AnneePrediction, Precision
UNION ALL
SELECT Organisme, AnneePrediction, Precision, 'ResultatFinal3eEcrire' AS feature, count(CASE WHEN (CAST(CAST(ResultatFinal3eEcrire AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(ResultatFinal3eEcrire AS DOUBLE) END) AS n_values, count(*) - count(CASE WHEN (CAST(CAST(ResultatFinal3eEcrire AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(ResultatFinal3eEcrire AS DOUBLE) END) AS n_missing, avg(CASE WHEN (CAST(CAST(ResultatFinal3eEcrire AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(ResultatFinal3eEcrire AS DOUBLE) END) AS mean, min(CASE WHEN (CAST(CAST(ResultatFinal3eEcrire AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(ResultatFinal3eEcrire AS DOUBLE) END) AS min, quantile_cont(CASE WHEN (CAST(CAST(ResultatFinal3eEcrire AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(ResultatFinal3eEcrire AS DOUBLE) END, 0.25) AS q1, quantile_cont(CASE WHEN (CAST(CAST(ResultatFinal3eEcrire AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(ResultatFinal3eEcrire AS DOUBLE) END, 0.5) AS median, quantile_cont(CASE WHEN (CAST(CAST(ResultatFinal3eEcrire AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(ResultatFinal3eEcrire AS DOUBLE) END, 0.75) AS q3, max(CASE WHEN (CAST(CAST(ResultatFinal3eEcrire AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(ResultatFinal3eEcrire AS DOUBLE) END) AS max FROM r GROUP BY Organisme, AnneePrediction, Precision
UNION ALL
SELECT Organisme, AnneePrediction, Precision, 'ResultatFinal3eResoudre' AS feature, count(CASE WHEN (CAST(CAST(ResultatFinal3eResoudre AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(ResultatFinal3eResoudre AS DOUBLE) END) AS n_values, count(*) - count(CASE WHEN (CAST(CAST(ResultatFinal3eResoudre AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(ResultatFinal3eResoudre AS DOUBLE) END) AS n_missing, avg(CASE WHEN (CAST(CAST(ResultatFinal3eResoudre AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(ResultatFinal3eResoudre AS DOUBLE) END) AS mean, min(CASE WHEN (CAST(CAST(ResultatFinal3eResoudre AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(ResultatFinal3eResoudre AS DOUBLE) END) AS min, quantile_cont(CASE WHEN (CAST(CAST(ResultatFinal3eResoudre AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(ResultatFinal3eResoudre AS DOUBLE) END, 0.25) AS q1, quantile_cont(CASE WHEN (CAST(CAST(ResultatFinal3eResoudre AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(ResultatFinal3eResoudre AS DOUBLE) END, 0.5) AS median, quantile_cont(CASE WHEN (CAST(CAST(ResultatFinal3eResoudre AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(ResultatFinal3eResoudre AS DOUBLE) END, 0.75) AS q3, max(CASE WHEN (CAST(CAST(ResultatFinal3eResoudre AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(ResultatFinal3eResoudre AS DOUBLE) END) AS max FROM r GROUP BY Organisme, AnneePrediction, Precision
UNION ALL
SELECT Organisme, AnneePrediction, Precision, 'ResultatFinal3eRaisonner' AS feature, count(CASE WHEN (CAST(CAST(ResultatFinal3eRaisonner AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(ResultatFinal3eRaisonner AS DOUBLE) END) AS n_values, count(*) - count(CASE WHEN (CAST(CAST(ResultatFinal3eRaisonner AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(ResultatFinal3eRaisonner AS DOUBLE) END) AS n_missing, avg(CASE WHEN (CAST(CAST(ResultatFinal3eRaisonner AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(ResultatFinal3eRaisonner AS DOUBLE) END) AS mean, min(CASE WHEN (CAST(CAST(ResultatFinal3eRaisonner AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(ResultatFinal3eRaisonner AS DOUBLE) END) AS min, quantile_cont(CASE WHEN (CAST(CAST(ResultatFinal3eRaisonner AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(ResultatFinal3eRaisonner AS DOUBLE) END, 0.25) AS q1, quantile_cont(CASE WHEN (CAST(CAST(ResultatFinal3eRaisonner AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(ResultatFinal3eRaisonner AS DOUBLE) END, 0.5) AS median, quantile_cont(CASE WHEN (CAST(CAST(ResultatFinal3eRaisonner AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(ResultatFinal3eRaisonner AS DOUBLE) END, 0.75) AS q3, max(CASE WHEN (CAST(CAST(ResultatFinal3eRaisonner AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(ResultatFinal3eRaisonner AS DOUBLE) END) AS max FROM r GROUP BY Organisme, AnneePrediction, Precision
UNION ALL
SELECT Organisme, AnneePrediction, Precision, 'NbAbsencesMotivees3e' AS feature, count(CASE WHEN (CAST(CAST(NbAbsencesMotivees3e AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(NbAbsencesMotivees3e AS DOUBLE) END) AS n_values, count(*) - count(CASE WHEN (CAST(CAST(NbAbsencesMotivees3e AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(NbAbsencesMotivees3e AS DOUBLE) END) AS n_missing, avg(CASE WHEN (CAST(CAST(NbAbsencesMotivees3e AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(NbAbsencesMotivees3e AS DOUBLE) END) AS mean, min(CASE WHEN (CAST(CAST(NbAbsencesMotivees3e AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(NbAbsencesMotivees3e AS DOUBLE) END) AS min, quantile_cont(CASE WHEN (CAST(CAST(NbAbsencesMotivees3e AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(NbAbsencesMotivees3e AS DOUBLE) END, 0.25) AS q1, quantile_cont(CASE WHEN (CAST(CAST(NbAbsencesMotivees3e AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(NbAbsencesMotivees3e AS DOUBLE) END, 0.5) AS median, quantile_cont(CASE WHEN (CAST(CAST(NbAbsencesMotivees3e AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(NbAbsencesMotivees3e AS DOUBLE) END, 0.75) AS q3, max(CASE WHEN (CAST(CAST(NbAbsencesMotivees3e AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(NbAbsencesMotivees3e AS DOUBLE) END) AS max FROM r GROUP BY Organisme, AnneePrediction, Precision
UNION ALL
SELECT Organisme, AnneePrediction, Precision, 'NbAbsencesNonMotivees3e' AS feature, count(CASE WHEN (CAST(CAST(NbAbsencesNonMotivees3e AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(NbAbsencesNonMotivees3e AS DOUBLE) END) AS n_values, count(*) - count(CASE WHEN (CAST(CAST(NbAbsencesNonMotivees3e AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(NbAbsencesNonMotivees3e AS DOUBLE) END) AS n_missing, avg(CASE WHEN (CAST(CAST(NbAbsencesNonMotivees3e AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(NbAbsencesNonMotivees3e AS DOUBLE) END) AS mean, min(CASE WHEN (CAST(CAST(NbAbsencesNonMotivees3e AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(NbAbsencesNonMotivees3e AS DOUBLE) END) AS min, quantile_cont(CASE WHEN (CAST(CAST(NbAbsencesNonMotivees3e AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(NbAbsencesNonMotivees3e AS DOUBLE) END, 0.25) AS q1, quantile_cont(CASE WHEN (CAST(CAST(NbAbsencesNonMotivees3e AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(NbAbsencesNonMotivees3e AS DOUBLE) END, 0.5) AS median, quantile_cont(CASE WHEN (CAST(CAST(NbAbsencesNonMotivees3e AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(NbAbsencesNonMotivees3e AS DOUBLE) END, 0.75) AS q3, max(CASE WHEN (CAST(CAST(NbAbsencesNonMotivees3e AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(NbAbsencesNonMotivees3e AS DOUBLE) END) AS max FROM r GROUP BY Organisme, AnneePrediction, Precision
UNION ALL
SELECT Organisme, AnneePrediction, Precision, 'NbRetards3e' AS feature, count(CASE WHEN (CAST(CAST(NbRetards3e AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(NbRetards3e AS DOUBLE) END) AS n_values, count(*) - count(CASE WHEN (CAST(CAST(NbRetards3e AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(NbRetards3e AS DOUBLE) END) AS n_missing, avg(CASE WHEN (CAST(CAST(NbRetards3e AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(NbRetards3e AS DOUBLE) END) AS mean, min(CASE WHEN (CAST(CAST(NbRetards3e AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(NbRetards3e AS DOUBLE) END) AS min, quantile_cont(CASE WHEN (CAST(CAST(NbRetards3e AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(NbRetards3e AS DOUBLE) END, 0.25) AS q1, quantile_cont(CASE WHEN (CAST(CAST(NbRetards3e AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(NbRetards3e AS DOUBLE) END, 0.5) AS median, quantile_cont(CASE WHEN (CAST(CAST(NbRetards3e AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(NbRetards3e AS DOUBLE) END, 0.75) AS q3, max(CASE WHEN (CAST(CAST(NbRetards3e AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(NbRetards3e AS DOUBLE) END) AS max FROM r GROUP BY Organisme, AnneePrediction, Precision
UNION ALL
SELECT Organisme, AnneePrediction, Precision, 'RESULTAT_ECRITURE_ETAPE_1_4E_ANNEE' AS feature, count(CASE WHEN (CAST(CAST(RESULTAT_ECRITURE_ETAPE_1_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_ECRITURE_ETAPE_1_4E_ANNEE AS DOUBLE) END) AS n_values, count(*) - count(CASE WHEN (CAST(CAST(RESULTAT_ECRITURE_ETAPE_1_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_ECRITURE_ETAPE_1_4E_ANNEE AS DOUBLE) END) AS n_missing, avg(CASE WHEN (CAST(CAST(RESULTAT_ECRITURE_ETAPE_1_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_ECRITURE_ETAPE_1_4E_ANNEE AS DOUBLE) END) AS mean, min(CASE WHEN (CAST(CAST(RESULTAT_ECRITURE_ETAPE_1_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_ECRITURE_ETAPE_1_4E_ANNEE AS DOUBLE) END) AS min, quantile_cont(CASE WHEN (CAST(CAST(RESULTAT_ECRITURE_ETAPE_1_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_ECRITURE_ETAPE_1_4E_ANNEE AS DOUBLE) END, 0.25) AS q1, quantile_cont(CASE WHEN (CAST(CAST(RESULTAT_ECRITURE_ETAPE_1_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_ECRITURE_ETAPE_1_4E_ANNEE AS DOUBLE) END, 0.5) AS median, quantile_cont(CASE WHEN (CAST(CAST(RESULTAT_ECRITURE_ETAPE_1_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_ECRITURE_ETAPE_1_4E_ANNEE AS DOUBLE) END, 0.75) AS q3, max(CASE WHEN (CAST(CAST(RESULTAT_ECRITURE_ETAPE_1_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_ECRITURE_ETAPE_1_4E_ANNEE AS DOUBLE) END) AS max FROM r GROUP BY Organisme, AnneePrediction, Precision
UNION ALL
SELECT Organisme, AnneePrediction, Precision, 'RESULTAT_ECRITURE_ETAPE_2_4E_ANNEE' AS feature, count(CASE WHEN (CAST(CAST(RESULTAT_ECRITURE_ETAPE_2_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_ECRITURE_ETAPE_2_4E_ANNEE AS DOUBLE) END) AS n_values, count(*) - count(CASE WHEN (CAST(CAST(RESULTAT_ECRITURE_ETAPE_2_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_ECRITURE_ETAPE_2_4E_ANNEE AS DOUBLE) END) AS n_missing, avg(CASE WHEN (CAST(CAST(RESULTAT_ECRITURE_ETAPE_2_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_ECRITURE_ETAPE_2_4E_ANNEE AS DOUBLE) END) AS mean, min(CASE WHEN (CAST(CAST(RESULTAT_ECRITURE_ETAPE_2_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_ECRITURE_ETAPE_2_4E_ANNEE AS DOUBLE) END) AS min, quantile_cont(CASE WHEN (CAST(CAST(RESULTAT_ECRITURE_ETAPE_2_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_ECRITURE_ETAPE_2_4E_ANNEE AS DOUBLE) END, 0.25) AS q1, quantile_cont(CASE WHEN (CAST(CAST(RESULTAT_ECRITURE_ETAPE_2_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_ECRITURE_ETAPE_2_4E_ANNEE AS DOUBLE) END, 0.5) AS median, quantile_cont(CASE WHEN (CAST(CAST(RESULTAT_ECRITURE_ETAPE_2_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_ECRITURE_ETAPE_2_4E_ANNEE AS DOUBLE) END, 0.75) AS q3, max(CASE WHEN (CAST(CAST(RESULTAT_ECRITURE_ETAPE_2_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_ECRITURE_ETAPE_2_4E_ANNEE AS DOUBLE) END) AS max FROM r GROUP BY Organisme, AnneePrediction, Precision
UNION ALL
SELECT Organisme, AnneePrediction, Precision, 'RESULTAT_LIRE_ETAPE_1_4E_ANNEE' AS feature, count(CASE WHEN (CAST(CAST(RESULTAT_LIRE_ETAPE_1_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_LIRE_ETAPE_1_4E_ANNEE AS DOUBLE) END) AS n_values, count(*) - count(CASE WHEN (CAST(CAST(RESULTAT_LIRE_ETAPE_1_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_LIRE_ETAPE_1_4E_ANNEE AS DOUBLE) END) AS n_missing, avg(CASE WHEN (CAST(CAST(RESULTAT_LIRE_ETAPE_1_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_LIRE_ETAPE_1_4E_ANNEE AS DOUBLE) END) AS mean, min(CASE WHEN (CAST(CAST(RESULTAT_LIRE_ETAPE_1_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_LIRE_ETAPE_1_4E_ANNEE AS DOUBLE) END) AS min, quantile_cont(CASE WHEN (CAST(CAST(RESULTAT_LIRE_ETAPE_1_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_LIRE_ETAPE_1_4E_ANNEE AS DOUBLE) END, 0.25) AS q1, quantile_cont(CASE WHEN (CAST(CAST(RESULTAT_LIRE_ETAPE_1_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_LIRE_ETAPE_1_4E_ANNEE AS DOUBLE) END, 0.5) AS median, quantile_cont(CASE WHEN (CAST(CAST(RESULTAT_LIRE_ETAPE_1_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_LIRE_ETAPE_1_4E_ANNEE AS DOUBLE) END, 0.75) AS q3, max(CASE WHEN (CAST(CAST(RESULTAT_LIRE_ETAPE_1_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_LIRE_ETAPE_1_4E_ANNEE AS DOUBLE) END) AS max FROM r GROUP BY Organisme, AnneePrediction, Precision
UNION ALL
SELECT Organisme, AnneePrediction, Precision, 'RESULTAT_LIRE_ETAPE_2_4E_ANNEE' AS feature, count(CASE WHEN (CAST(CAST(RESULTAT_LIRE_ETAPE_2_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_LIRE_ETAPE_2_4E_ANNEE AS DOUBLE) END) AS n_values, count(*) - count(CASE WHEN (CAST(CAST(RESULTAT_LIRE_ETAPE_2_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_LIRE_ETAPE_2_4E_ANNEE AS DOUBLE) END) AS n_missing, avg(CASE WHEN (CAST(CAST(RESULTAT_LIRE_ETAPE_2_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_LIRE_ETAPE_2_4E_ANNEE AS DOUBLE) END) AS mean, min(CASE WHEN (CAST(CAST(RESULTAT_LIRE_ETAPE_2_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_LIRE_ETAPE_2_4E_ANNEE AS DOUBLE) END) AS min, quantile_cont(CASE WHEN (CAST(CAST(RESULTAT_LIRE_ETAPE_2_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_LIRE_ETAPE_2_4E_ANNEE AS DOUBLE) END, 0.25) AS q1, quantile_cont(CASE WHEN (CAST(CAST(RESULTAT_LIRE_ETAPE_2_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_LIRE_ETAPE_2_4E_ANNEE AS DOUBLE) END, 0.5) AS median, quantile_cont(CASE WHEN (CAST(CAST(RESULTAT_LIRE_ETAPE_2_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_LIRE_ETAPE_2_4E_ANNEE AS DOUBLE) END, 0.75) AS q3, max(CASE WHEN (CAST(CAST(RESULTAT_LIRE_ETAPE_2_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_LIRE_ETAPE_2_4E_ANNEE AS DOUBLE) END) AS max FROM r GROUP BY Organisme, AnneePrediction, Precision
UNION ALL
SELECT Organisme, AnneePrediction, Precision, 'RESULTAT_COMMUNIQUER_ETAPE_1_4E_ANNEE' AS feature, count(CASE WHEN (CAST(CAST(RESULTAT_COMMUNIQUER_ETAPE_1_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_COMMUNIQUER_ETAPE_1_4E_ANNEE AS DOUBLE) END) AS n_values, count(*) - count(CASE WHEN (CAST(CAST(RESULTAT_COMMUNIQUER_ETAPE_1_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_COMMUNIQUER_ETAPE_1_4E_ANNEE AS DOUBLE) END) AS n_missing, avg(CASE WHEN (CAST(CAST(RESULTAT_COMMUNIQUER_ETAPE_1_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_COMMUNIQUER_ETAPE_1_4E_ANNEE AS DOUBLE) END) AS mean, min(CASE WHEN (CAST(CAST(RESULTAT_COMMUNIQUER_ETAPE_1_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_COMMUNIQUER_ETAPE_1_4E_ANNEE AS DOUBLE) END) AS min, quantile_cont(CASE WHEN (CAST(CAST(RESULTAT_COMMUNIQUER_ETAPE_1_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_COMMUNIQUER_ETAPE_1_4E_ANNEE AS DOUBLE) END, 0.25) AS q1, quantile_cont(CASE WHEN (CAST(CAST(RESULTAT_COMMUNIQUER_ETAPE_1_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_COMMUNIQUER_ETAPE_1_4E_ANNEE AS DOUBLE) END, 0.5) AS median, quantile_cont(CASE WHEN (CAST(CAST(RESULTAT_COMMUNIQUER_ETAPE_1_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_COMMUNIQUER_ETAPE_1_4E_ANNEE AS DOUBLE) END, 0.75) AS q3, max(CASE WHEN (CAST(CAST(RESULTAT_COMMUNIQUER_ETAPE_1_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_COMMUNIQUER_ETAPE_1_4E_ANNEE AS DOUBLE) END) AS max FROM r GROUP BY Organisme, AnneePrediction, Precision
UNION ALL
SELECT Organisme, AnneePrediction, Precision, 'RESULTAT_COMMUNIQUER_ETAPE_2_4E_ANNEE' AS feature, count(CASE WHEN (CAST(CAST(RESULTAT_COMMUNIQUER_ETAPE_2_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_COMMUNIQUER_ETAPE_2_4E_ANNEE AS DOUBLE) END) AS n_values, count(*) - count(CASE WHEN (CAST(CAST(RESULTAT_COMMUNIQUER_ETAPE_2_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_COMMUNIQUER_ETAPE_2_4E_ANNEE AS DOUBLE) END) AS n_missing, avg(CASE WHEN (CAST(CAST(RESULTAT_COMMUNIQUER_ETAPE_2_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_COMMUNIQUER_ETAPE_2_4E_ANNEE AS DOUBLE) END) AS mean, min(CASE WHEN (CAST(CAST(RESULTAT_COMMUNIQUER_ETAPE_2_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_COMMUNIQUER_ETAPE_2_4E_ANNEE AS DOUBLE) END) AS min, quantile_cont(CASE WHEN (CAST(CAST(RESULTAT_COMMUNIQUER_ETAPE_2_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_COMMUNIQUER_ETAPE_2_4E_ANNEE AS DOUBLE) END, 0.25) AS q1, quantile_cont(CASE WHEN (CAST(CAST(RESULTAT_COMMUNIQUER_ETAPE_2_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_COMMUNIQUER_ETAPE_2_4E_ANNEE AS DOUBLE) END, 0.5) AS median, quantile_cont(CASE WHEN (CAST(CAST(RESULTAT_COMMUNIQUER_ETAPE_2_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_COMMUNIQUER_ETAPE_2_4E_ANNEE AS DOUBLE) END, 0.75) AS q3, max(CASE WHEN (CAST(CAST(RESULTAT_COMMUNIQUER_ETAPE_2_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_COMMUNIQUER_ETAPE_2_4E_ANNEE AS DOUBLE) END) AS max FROM r GROUP BY Organisme, AnneePrediction, Precision
UNION ALL
SELECT Organisme, AnneePrediction, Precision, 'RESULTAT_RAISONNER_ETAPE_1_4E_ANNEE' AS feature, count(CASE WHEN (CAST(CAST(RESULTAT_RAISONNER_ETAPE_1_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_RAISONNER_ETAPE_1_4E_ANNEE AS DOUBLE) END) AS n_values, count(*) - count(CASE WHEN (CAST(CAST(RESULTAT_RAISONNER_ETAPE_1_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_RAISONNER_ETAPE_1_4E_ANNEE AS DOUBLE) END) AS n_missing, avg(CASE WHEN (CAST(CAST(RESULTAT_RAISONNER_ETAPE_1_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_RAISONNER_ETAPE_1_4E_ANNEE AS DOUBLE) END) AS mean, min(CASE WHEN (CAST(CAST(RESULTAT_RAISONNER_ETAPE_1_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_RAISONNER_ETAPE_1_4E_ANNEE AS DOUBLE) END) AS min, quantile_cont(CASE WHEN (CAST(CAST(RESULTAT_RAISONNER_ETAPE_1_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_RAISONNER_ETAPE_1_4E_ANNEE AS DOUBLE) END, 0.25) AS q1, quantile_cont(CASE WHEN (CAST(CAST(RESULTAT_RAISONNER_ETAPE_1_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_RAISONNER_ETAPE_1_4E_ANNEE AS DOUBLE) END, 0.5) AS median, quantile_cont(CASE WHEN (CAST(CAST(RESULTAT_RAISONNER_ETAPE_1_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_RAISONNER_ETAPE_1_4E_ANNEE AS DOUBLE) END, 0.75) AS q3, max(CASE WHEN (CAST(CAST(RESULTAT_RAISONNER_ETAPE_1_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_RAISONNER_ETAPE_1_4E_ANNEE AS DOUBLE) END) AS max FROM r GROUP BY Organisme, AnneePrediction, Precision
UNION ALL
SELECT Organisme, AnneePrediction, Precision, 'RESULTAT_RAISONNER_ETAPE_2_4E_ANNEE' AS feature, count(CASE WHEN (CAST(CAST(RESULTAT_RAISONNER_ETAPE_2_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_RAISONNER_ETAPE_2_4E_ANNEE AS DOUBLE) END) AS n_values, count(*) - count(CASE WHEN (CAST(CAST(RESULTAT_RAISONNER_ETAPE_2_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_RAISONNER_ETAPE_2_4E_ANNEE AS DOUBLE) END) AS n_missing, avg(CASE WHEN (CAST(CAST(RESULTAT_RAISONNER_ETAPE_2_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_RAISONNER_ETAPE_2_4E_ANNEE AS DOUBLE) END) AS mean, min(CASE WHEN (CAST(CAST(RESULTAT_RAISONNER_ETAPE_2_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_RAISONNER_ETAPE_2_4E_ANNEE AS DOUBLE) END) AS min, quantile_cont(CASE WHEN (CAST(CAST(RESULTAT_RAISONNER_ETAPE_2_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_RAISONNER_ETAPE_2_4E_ANNEE AS DOUBLE) END, 0.25) AS q1, quantile_cont(CASE WHEN (CAST(CAST(RESULTAT_RAISONNER_ETAPE_2_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_RAISONNER_ETAPE_2_4E_ANNEE AS DOUBLE) END, 0.5) AS median, quantile_cont(CASE WHEN (CAST(CAST(RESULTAT_RAISONNER_ETAPE_2_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_RAISONNER_ETAPE_2_4E_ANNEE AS DOUBLE) END, 0.75) AS q3, max(CASE WHEN (CAST(CAST(RESULTAT_RAISONNER_ETAPE_2_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_RAISONNER_ETAPE_2_4E_ANNEE AS DOUBLE) END) AS max FROM r GROUP BY Organisme, AnneePrediction, Precision
UNION ALL
SELECT Organisme, AnneePrediction, Precision, 'RESULTAT_RESOUDRE_ETAPE_1_4E_ANNEE' AS feature, count(CASE WHEN (CAST(CAST(RESULTAT_RESOUDRE_ETAPE_1_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_RESOUDRE_ETAPE_1_4E_ANNEE AS DOUBLE) END) AS n_values, count(*) - count(CASE WHEN (CAST(CAST(RESULTAT_RESOUDRE_ETAPE_1_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_RESOUDRE_ETAPE_1_4E_ANNEE AS DOUBLE) END) AS n_missing, avg(CASE WHEN (CAST(CAST(RESULTAT_RESOUDRE_ETAPE_1_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_RESOUDRE_ETAPE_1_4E_ANNEE AS DOUBLE) END) AS mean, min(CASE WHEN (CAST(CAST(RESULTAT_RESOUDRE_ETAPE_1_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_RESOUDRE_ETAPE_1_4E_ANNEE AS DOUBLE) END) AS min, quantile_cont(CASE WHEN (CAST(CAST(RESULTAT_RESOUDRE_ETAPE_1_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_RESOUDRE_ETAPE_1_4E_ANNEE AS DOUBLE) END, 0.25) AS q1, quantile_cont(CASE WHEN (CAST(CAST(RESULTAT_RESOUDRE_ETAPE_1_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_RESOUDRE_ETAPE_1_4E_ANNEE AS DOUBLE) END, 0.5) AS median, quantile_cont(CASE WHEN (CAST(CAST(RESULTAT_RESOUDRE_ETAPE_1_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_RESOUDRE_ETAPE_1_4E_ANNEE AS DOUBLE) END, 0.75) AS q3, max(CASE WHEN (CAST(CAST(RESULTAT_RESOUDRE_ETAPE_1_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_RESOUDRE_ETAPE_1_4E_ANNEE AS DOUBLE) END) AS max FROM r GROUP BY Organisme, AnneePrediction, Precision
UNION ALL
SELECT Organisme, AnneePrediction, Precision, 'RESULTAT_RESOUDRE_ETAPE_2_4E_ANNEE' AS feature, count(CASE WHEN (CAST(CAST(RESULTAT_RESOUDRE_ETAPE_2_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_RESOUDRE_ETAPE_2_4E_ANNEE AS DOUBLE) END) AS n_values, count(*) - count(CASE WHEN (CAST(CAST(RESULTAT_RESOUDRE_ETAPE_2_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_RESOUDRE_ETAPE_2_4E_ANNEE AS DOUBLE) END) AS n_missing, avg(CASE WHEN (CAST(CAST(RESULTAT_RESOUDRE_ETAPE_2_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_RESOUDRE_ETAPE_2_4E_ANNEE AS DOUBLE) END) AS mean, min(CASE WHEN (CAST(CAST(RESULTAT_RESOUDRE_ETAPE_2_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_RESOUDRE_ETAPE_2_4E_ANNEE AS DOUBLE) END) AS min, quantile_cont(CASE WHEN (CAST(CAST(RESULTAT_RESOUDRE_ETAPE_2_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_RESOUDRE_ETAPE_2_4E_ANNEE AS DOUBLE) END, 0.25) AS q1, quantile_cont(CASE WHEN (CAST(CAST(RESULTAT_RESOUDRE_ETAPE_2_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_RESOUDRE_ETAPE_2_4E_ANNEE AS DOUBLE) END, 0.5) AS median, quantile_cont(CASE WHEN (CAST(CAST(RESULTAT_RESOUDRE_ETAPE_2_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_RESOUDRE_ETAPE_2_4E_ANNEE AS DOUBLE) END, 0.75) AS q3, max(CASE WHEN (CAST(CAST(RESULTAT_RESOUDRE_ETAPE_2_4E_ANNEE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(RESULTAT_RESOUDRE_ETAPE_2_4E_ANNEE AS DOUBLE) END) AS max FROM r GROUP BY Organisme, AnneePrediction, Precision
UNION ALL
SELECT Organisme, AnneePrediction, Precision, 'NotePassageExamenEcriture' AS feature, count(CASE WHEN (CAST(CAST(NotePassageExamenEcriture AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(NotePassageExamenEcriture AS DOUBLE) END) AS n_values, count(*) - count(CASE WHEN (CAST(CAST(NotePassageExamenEcriture AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(NotePassageExamenEcriture AS DOUBLE) END) AS n_missing, avg(CASE WHEN (CAST(CAST(NotePassageExamenEcriture AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(NotePassageExamenEcriture AS DOUBLE) END) AS mean, min(CASE WHEN (CAST(CAST(NotePassageExamenEcriture AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(NotePassageExamenEcriture AS DOUBLE) END) AS min, quantile_cont(CASE WHEN (CAST(CAST(NotePassageExamenEcriture AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(NotePassageExamenEcriture AS DOUBLE) END, 0.25) AS q1, quantile_cont(CASE WHEN (CAST(CAST(NotePassageExamenEcriture AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(NotePassageExamenEcriture AS DOUBLE) END, 0.5) AS median, quantile_cont(CASE WHEN (CAST(CAST(NotePassageExamenEcriture AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(NotePassageExamenEcriture AS DOUBLE) END, 0.75) AS q3, max(CASE WHEN (CAST(CAST(NotePassageExamenEcriture AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(NotePassageExamenEcriture AS DOUBLE) END) AS max FROM r GROUP BY Organisme, AnneePrediction, Precision
UNION ALL
SELECT Organisme, AnneePrediction, Precision, 'ResultatExamen' AS feature, count(CASE WHEN (CAST(CAST(ResultatExamen AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(ResultatExamen AS DOUBLE) END) AS n_values, count(*) - count(CASE WHEN (CAST(CAST(ResultatExamen AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(ResultatExamen AS DOUBLE) END) AS n_missing, avg(CASE WHEN (CAST(CAST(ResultatExamen AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(ResultatExamen AS DOUBLE) END) AS mean, min(CASE WHEN (CAST(CAST(ResultatExamen AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(ResultatExamen AS DOUBLE) END) AS min, quantile_cont(CASE WHEN (CAST(CAST(ResultatExamen AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(ResultatExamen AS DOUBLE) END, 0.25) AS q1, quantile_cont(CASE WHEN (CAST(CAST(ResultatExamen AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(ResultatExamen AS DOUBLE) END, 0.5) AS median, quantile_cont(CASE WHEN (CAST(CAST(ResultatExamen AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(ResultatExamen AS DOUBLE) END, 0.75) AS q3, max(CASE WHEN (CAST(CAST(ResultatExamen AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(ResultatExamen AS DOUBLE) END) AS max FROM r GROUP BY Organisme, AnneePrediction, Precision
