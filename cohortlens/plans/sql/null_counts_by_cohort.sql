-- Missing values (null or NaN) of every grade 4 column per cohort.
SELECT *, n_missing > 0 AS has_missing FROM (
SELECT Organisme, AnneePrediction, Precision, 'IdClient' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE IdClient IS NULL) AS n_missing FROM pupils_g4 GROUP BY Organisme, AnneePrediction, Precision
UNION ALL
SELECT Organisme, AnneePrediction, Precision, 'AnneePrediction' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE AnneePrediction IS NULL) AS n_missing FROM pupils_g4 GROUP BY Organisme, AnneePrediction, Precision
UNION ALL
SELECT Organisme, AnneePrediction, Precision, 'Precision' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE Precision IS NULL) AS n_missing FROM pupils_g4 GROUP BY Organisme, AnneePrediction, Precision
UNION ALL
SELECT Organisme, AnneePrediction, Precision, 'Organisme' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE Organisme IS NULL) AS n_missing FROM pupils_g4 GROUP BY Organisme, AnneePrediction, Precision
UNION ALL
SELECT Organisme, AnneePrediction, Precision, 'Fiche' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE Fiche IS NULL) AS n_missing FROM pupils_g4 GROUP BY Organisme, AnneePrediction, Precision
UNION ALL
SELECT Organisme, AnneePrediction, Precision, 'Annee' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE Annee IS NULL) AS n_missing FROM pupils_g4 GROUP BY Organisme, AnneePrediction, Precision
UNION ALL
SELECT Organisme, AnneePrediction, Precision, 'Ecole' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE Ecole IS NULL) AS n_missing FROM pupils_g4 GROUP BY Organisme, AnneePrediction, Precision
UNION ALL
SELECT Organisme, AnneePrediction, Precision, 'Sexe' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE Sexe IS NULL) AS n_missing FROM pupils_g4 GROUP BY Organisme, AnneePrediction, Precision
UNION ALL
SELECT Organisme, AnneePrediction, Precision, 'GroupeRepere' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE GroupeRepere IS NULL) AS n_missing FROM pupils_g4 GROUP BY Organisme, AnneePrediction, Precision
UNION ALL
SELECT Organisme, AnneePrediction, Precision, 'Age30Septembre' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE Age30Septembre IS NULL) AS n_missing FROM pupils_g4 GROUP BY Organisme, AnneePrediction, Precision
UNION ALL
SELECT Organisme, AnneePrediction, Precision, 'IndFrancophone' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE IndFrancophone IS NULL) AS n_missing FROM pupils_g4 GROUP BY Organisme, AnneePrediction, Precision
UNION ALL
SELECT Organisme, AnneePrediction, Precision, 'IndEHDAA' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE IndEHDAA IS NULL) AS n_missing FROM pupils_g4 GROUP BY Organisme, AnneePrediction, Precision
UNION ALL
SELECT Organisme, AnneePrediction, Precision, 'IndPlanIntervention' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE IndPlanIntervention IS NULL) AS n_missing FROM pupils_g4 GROUP BY Organisme, AnneePrediction, Precision
UNION ALL
SELECT Organisme, AnneePrediction, Precision, 'ResultatFinal3eCommuniquer' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE ResultatFinal3eCommuniquer IS NULL OR (CAST(ResultatFinal3eCommuniquer AS VARCHAR) IN ('nan', '-nan'))) AS n_missing FROM pupils_g4 GROUP BY Organisme, AnneePrediction, Precision
UNION ALL
SELECT Organisme, AnneePrediction, Precision, 'ResultatFinal3eLire' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE ResultatFinal3eLire IS NULL OR (CAST(ResultatFinal3eLire AS VARCHAR) IN ('nan', '-nan'))) AS n_missing FROM pupils_g4 GROUP BY Organisme, AnneePrediction, Precision
UNION ALL
SELECT Organisme, AnneePrediction, Precision, 'ResultatFinal3eEcrire' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE ResultatFinal3eEcrire IS NULL OR (CAST(ResultatFinal3eEcrire AS VARCHAR) IN ('nan', '-nan'))) AS n_missing FROM pupils_g4 GROUP BY Organisme, AnneePrediction, Precision
UNION ALL
SELECT Organisme, AnneePrediction, Precision, 'ResultatFinal3eResoudre' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE ResultatFinal3eResoudre IS NULL OR (CAST(ResultatFinal3eResoudre AS VARCHAR) IN ('nan', '-nan'))) AS n_missing FROM pupils_g4 GROUP BY Organisme, AnneePrediction, Precision
UNION ALL
SELECT Organisme, AnneePrediction, Precision, 'ResultatFinal3eRaisonner' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE ResultatFinal3eRaisonner IS NULL OR (CAST(ResultatFinal3eRaisonner AS VARCHAR) IN ('nan', '-nan'))) AS n_missing FROM pupils_g4 GROUP BY Organisme, AnneePrediction, Precision
UNION ALL
SELECT Organisme, AnneePrediction, Precision, 'NbAbsencesMotivees3e' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE NbAbsencesMotivees3e IS NULL OR (CAST(NbAbsencesMotivees3e AS VARCHAR) IN ('nan', '-nan'))) AS n_missing FROM pupils_g4 GROUP BY Organisme, AnneePrediction, Precision
UNION ALL
SELECT Organisme, AnneePrediction, Precision, 'NbAbsencesNonMotivees3e' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE NbAbsencesNonMotivees3e IS NULL OR (CAST(NbAbsencesNonMotivees3e AS VARCHAR) IN ('nan', '-nan'))) AS n_missing FROM pupils_g4 GROUP BY Organisme, AnneePrediction, Precision
UNION ALL
SELECT Organisme, AnneePrediction, Precision, 'NbRetards3e' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE NbRetards3e IS NULL OR (CAST(NbRetards3e AS VARCHAR) IN ('nan', '-nan'))) AS n_missing FROM pupils_g4 GROUP BY Organisme, AnneePrediction, Precision
UNION ALL
SELECT Organisme, AnneePrediction, Precision, 'IndEchecEcritureExamen' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE IndEchecEcritureExamen IS NULL OR (CAST(IndEchecEcritureExamen AS VARCHAR) IN ('nan', '-nan'))) AS n_missing FROM pupils_g4 GROUP BY Organisme, AnneePrediction, Precision
UNION ALL
SELECT Organisme, AnneePrediction, Precision, 'RESULTAT_ECRITURE_ETAPE_1_4E_ANNEE' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE RESULTAT_ECRITURE_ETAPE_1_4E_ANNEE IS NULL OR (CAST(RESULTAT_ECRITURE_ETAPE_1_4E_ANNEE AS VARCHAR) IN ('nan', '-nan'))) AS n_missing FROM pupils_g4 GROUP BY Organisme, AnneePrediction, Precision
UNION ALL
SELECT Organisme, AnneePrediction, Precision, 'RESULTAT_ECRITURE_ETAPE_2_4E_ANNEE' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE RESULTAT_ECRITURE_ETAPE_2_4E_ANNEE IS NULL OR (CAST(RESULTAT_ECRITURE_ETAPE_2_4E_ANNEE AS VARCHAR) IN ('nan', '-nan'))) AS n_missing FROM pupils_g4 GROUP BY Organisme, AnneePrediction, Precision
UNION ALL
SELECT Organisme, AnneePrediction, Precision, 'RESULTAT_LIRE_ETAPE_1_4E_ANNEE' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE RESULTAT_LIRE_ETAPE_1_4E_ANNEE IS NULL OR (CAST(RESULTAT_LIRE_ETAPE_1_4E_ANNEE AS VARCHAR) IN ('nan', '-nan'))) AS n_missing FROM pupils_g4 GROUP BY Organisme, AnneePrediction, Precision
UNION ALL
SELECT Organisme, AnneePrediction, Precision, 'RESULTAT_LIRE_ETAPE_2_4E_ANNEE' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE RESULTAT_LIRE_ETAPE_2_4E_ANNEE IS NULL OR (CAST(RESULTAT_LIRE_ETAPE_2_4E_ANNEE AS VARCHAR) IN ('nan', '-nan'))) AS n_missing FROM pupils_g4 GROUP BY Organisme, AnneePrediction, Precision
UNION ALL
SELECT Organisme, AnneePrediction, Precision, 'RESULTAT_COMMUNIQUER_ETAPE_1_4E_ANNEE' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE RESULTAT_COMMUNIQUER_ETAPE_1_4E_ANNEE IS NULL OR (CAST(RESULTAT_COMMUNIQUER_ETAPE_1_4E_ANNEE AS VARCHAR) IN ('nan', '-nan'))) AS n_missing FROM pupils_g4 GROUP BY Organisme, AnneePrediction, Precision
UNION ALL
SELECT Organisme, AnneePrediction, Precision, 'RESULTAT_COMMUNIQUER_ETAPE_2_4E_ANNEE' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE RESULTAT_COMMUNIQUER_ETAPE_2_4E_ANNEE IS NULL OR (CAST(RESULTAT_COMMUNIQUER_ETAPE_2_4E_ANNEE AS VARCHAR) IN ('nan', '-nan'))) AS n_missing FROM pupils_g4 GROUP BY Organisme, AnneePrediction, Precision
UNION ALL
SELECT Organisme, AnneePrediction, Precision, 'RESULTAT_RAISONNER_ETAPE_1_4E_ANNEE' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE RESULTAT_RAISONNER_ETAPE_1_4E_ANNEE IS NULL OR (CAST(RESULTAT_RAISONNER_ETAPE_1_4E_ANNEE AS VARCHAR) IN ('nan', '-nan'))) AS n_missing FROM pupils_g4 GROUP BY Organisme, AnneePrediction, Precision
UNION ALL
SELECT Organisme, AnneePrediction, Precision, 'RESULTAT_RAISONNER_ETAPE_2_4E_ANNEE' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE RESULTAT_RAISONNER_ETAPE_2_4E_ANNEE IS NULL OR (CAST(RESULTAT_RAISONNER_ETAPE_2_4E_ANNEE AS VARCHAR) IN ('nan', '-nan'))) AS n_missing FROM pupils_g4 GROUP BY Organisme, AnneePrediction, Precision
UNION ALL
SELECT Organisme, AnneePrediction, Precision, 'RESULTAT_RESOUDRE_ETAPE_1_4E_ANNEE' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE RESULTAT_RESOUDRE_ETAPE_1_4E_ANNEE IS NULL OR (CAST(RESULTAT_RESOUDRE_ETAPE_1_4E_ANNEE AS VARCHAR) IN ('nan', '-nan'))) AS n_missing FROM pupils_g4 GROUP BY Organisme, AnneePrediction, Precision
UNION ALL
SELECT Organisme, AnneePrediction, Precision, 'RESULTAT_RESOUDRE_ETAPE_2_4E_ANNEE' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE RESULTAT_RESOUDRE_ETAPE_2_4E_ANNEE IS NULL OR (CAST(RESULTAT_RESOUDRE_ETAPE_2_4E_ANNEE AS VARCHAR) IN ('nan', '-nan'))) AS n_missing FROM pupils_g4 GROUP BY Organisme, AnneePrediction, Precision
UNION ALL
SELECT Organisme, AnneePrediction, Precision, 'NotePassageExamenEcriture' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE NotePassageExamenEcriture IS NULL OR (CAST(NotePassageExamenEcriture AS VARCHAR) IN ('nan', '-nan'))) AS n_missing FROM pupils_g4 GROUP BY Organisme, AnneePrediction, Precision
UNION ALL
SELECT Organisme, AnneePrediction, Precision, 'ResultatExamen' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE ResultatExamen IS NULL OR (CAST(ResultatExamen AS VARCHAR) IN ('nan', '-nan'))) AS n_missing FROM pupils_g4 GROUP BY Organisme, AnneePrediction, Precision
UNION ALL
SELECT Organisme, AnneePrediction, Precision, 'TypeDataset' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE TypeDataset IS NULL) AS n_missing FROM pupils_g4 GROUP BY Organisme, AnneePrediction, Precision
UNION ALL
SELECT Organisme, AnneePrediction, Precision, 'Prediction' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE Prediction IS NULL OR (CAST(Prediction AS VARCHAR) IN ('nan', '-nan'))) AS n_missing FROM pupils_g4 GROUP BY Organisme, AnneePrediction, Precision
UNION ALL
SELECT Organisme, AnneePrediction, Precision, 'PredictionProbabilite' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE PredictionProbabilite IS NULL OR (CAST(PredictionProbabilite AS VARCHAR) IN ('nan', '-nan'))) AS n_missing FROM pupils_g4 GROUP BY Organisme, AnneePrediction, Precision
UNION ALL
SELECT Organisme, AnneePrediction, Precision, 'IndEchecEcritureExamenOriginal' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE IndEchecEcritureExamenOriginal IS NULL OR (CAST(IndEchecEcritureExamenOriginal AS VARCHAR) IN ('nan', '-nan'))) AS n_missing FROM pupils_g4 GROUP BY Organisme, AnneePrediction, Precision
) u
