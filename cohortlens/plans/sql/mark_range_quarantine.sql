-- Rows with a NaN or out-of-range mark, counted per cohort.
WITH q AS (SELECT Organisme, AnneePrediction, Precision, (coalesce((CAST(ResultatFinal3eCommuniquer AS VARCHAR) IN ('nan', '-nan')) OR ResultatFinal3eCommuniquer < 0 OR ResultatFinal3eCommuniquer > 100, false) OR coalesce((CAST(ResultatFinal3eLire AS VARCHAR) IN ('nan', '-nan')) OR ResultatFinal3eLire < 0 OR ResultatFinal3eLire > 100, false) OR coalesce((CAST(ResultatFinal3eEcrire AS VARCHAR) IN ('nan', '-nan')) OR ResultatFinal3eEcrire < 0 OR ResultatFinal3eEcrire > 100, false) OR coalesce((CAST(ResultatFinal3eResoudre AS VARCHAR) IN ('nan', '-nan')) OR ResultatFinal3eResoudre < 0 OR ResultatFinal3eResoudre > 100, false) OR coalesce((CAST(ResultatFinal3eRaisonner AS VARCHAR) IN ('nan', '-nan')) OR ResultatFinal3eRaisonner < 0 OR ResultatFinal3eRaisonner > 100, false) OR coalesce((CAST(RESULTAT_ECRITURE_ETAPE_1_4E_ANNEE AS VARCHAR) IN ('nan', '-nan')) OR RESULTAT_ECRITURE_ETAPE_1_4E_ANNEE < 0 OR RESULTAT_ECRITURE_ETAPE_1_4E_ANNEE > 100, false) OR coalesce((CAST(RESULTAT_ECRITURE_ETAPE_2_4E_ANNEE AS VARCHAR) IN ('nan', '-nan')) OR RESULTAT_ECRITURE_ETAPE_2_4E_ANNEE < 0 OR RESULTAT_ECRITURE_ETAPE_2_4E_ANNEE > 100, false) OR coalesce((CAST(RESULTAT_LIRE_ETAPE_1_4E_ANNEE AS VARCHAR) IN ('nan', '-nan')) OR RESULTAT_LIRE_ETAPE_1_4E_ANNEE < 0 OR RESULTAT_LIRE_ETAPE_1_4E_ANNEE > 100, false) OR coalesce((CAST(RESULTAT_LIRE_ETAPE_2_4E_ANNEE AS VARCHAR) IN ('nan', '-nan')) OR RESULTAT_LIRE_ETAPE_2_4E_ANNEE < 0 OR RESULTAT_LIRE_ETAPE_2_4E_ANNEE > 100, false) OR coalesce((CAST(RESULTAT_COMMUNIQUER_ETAPE_1_4E_ANNEE AS VARCHAR) IN ('nan', '-nan')) OR RESULTAT_COMMUNIQUER_ETAPE_1_4E_ANNEE < 0 OR RESULTAT_COMMUNIQUER_ETAPE_1_4E_ANNEE > 100, false) OR coalesce((CAST(RESULTAT_COMMUNIQUER_ETAPE_2_4E_ANNEE AS VARCHAR) IN ('nan', '-nan')) OR RESULTAT_COMMUNIQUER_ETAPE_2_4E_ANNEE < 0 OR RESULTAT_COMMUNIQUER_ETAPE_2_4E_ANNEE > 100, false) OR coalesce((CAST(RESULTAT_RAISONNER_ETAPE_1_4E_ANNEE AS VARCHAR) IN ('nan', '-nan')) OR RESULTAT_RAISONNER_ETAPE_1_4E_ANNEE < 0 OR RESULTAT_RAISONNER_ETAPE_1_4E_ANNEE > 100, false) OR coalesce((CAST(RESULTAT_RAISONNER_ETAPE_2_4E_ANNEE AS VARCHAR) IN ('nan', '-nan')) OR RESULTAT_RAISONNER_ETAPE_2_4E_ANNEE < 0 OR RESULTAT_RAISONNER_ETAPE_2_4E_ANNEE > 100, false) OR coalesce((CAST(RESULTAT_RESOUDRE_ETAPE_1_4E_ANNEE AS VARCHAR) IN ('nan', '-nan')) OR RESULTAT_RESOUDRE_ETAPE_1_4E_ANNEE < 0 OR RESULTAT_RESOUDRE_ETAPE_1_4E_ANNEE > 100, false) OR coalesce((CAST(RESULTAT_RESOUDRE_ETAPE_2_4E_ANNEE AS VARCHAR) IN ('nan', '-nan')) OR RESULTAT_RESOUDRE_ETAPE_2_4E_ANNEE < 0 OR RESULTAT_RESOUDRE_ETAPE_2_4E_ANNEE > 100, false) OR coalesce((CAST(ResultatExamen AS VARCHAR) IN ('nan', '-nan')) OR ResultatExamen < 0 OR ResultatExamen > 100, false)) AS bad FROM pupils_g4)
SELECT Organisme, AnneePrediction, Precision, count(*) AS n_rows, count(*) FILTER (WHERE NOT bad) AS n_clean, count(*) FILTER (WHERE bad) AS n_quarantined
FROM q GROUP BY Organisme, AnneePrediction, Precision
