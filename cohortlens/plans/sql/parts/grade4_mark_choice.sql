-- Writing mark column chosen per grade 4 cohort: the moment's column, or an
-- earlier moment's when the column is null or NaN on all the cohort's rows.
SELECT Organisme, AnneePrediction, Precision,
       CASE Precision WHEN '0' THEN 0
                      WHEN '1' THEN CASE WHEN h1 THEN 1 ELSE 0 END
                      WHEN '2' THEN CASE WHEN h2 THEN 2 WHEN h1 THEN 1 ELSE 0 END END AS k
FROM (SELECT Organisme, AnneePrediction, Precision,
             bool_or(RESULTAT_ECRITURE_ETAPE_1_4E_ANNEE IS NOT NULL AND NOT (CAST(RESULTAT_ECRITURE_ETAPE_1_4E_ANNEE AS VARCHAR) IN ('nan', '-nan'))) AS h1,
             bool_or(RESULTAT_ECRITURE_ETAPE_2_4E_ANNEE IS NOT NULL AND NOT (CAST(RESULTAT_ECRITURE_ETAPE_2_4E_ANNEE AS VARCHAR) IN ('nan', '-nan'))) AS h2
      FROM pupils_g4 GROUP BY Organisme, AnneePrediction, Precision) p
