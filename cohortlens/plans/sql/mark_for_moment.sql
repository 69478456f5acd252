-- Writing mark of each cohort's moment, for both grades.
WITH src AS (
  SELECT 'ERE4P' AS sujet, Organisme, AnneePrediction, Precision, Fiche,
         ResultatFinal3eEcrire AS m0, RESULTAT_ECRITURE_ETAPE_1_4E_ANNEE AS m1, RESULTAT_ECRITURE_ETAPE_2_4E_ANNEE AS m2,
         'ResultatFinal3eEcrire' AS c0, 'RESULTAT_ECRITURE_ETAPE_1_4E_ANNEE' AS c1, 'RESULTAT_ECRITURE_ETAPE_2_4E_ANNEE' AS c2
  FROM pupils_g4
  UNION ALL
  SELECT 'ERE6P', Organisme, AnneePrediction, Precision, Fiche,
         ResFinal5eEcrire, ResEtape1Ecrire, ResEtape2Ecrire, 'ResFinal5eEcrire', 'ResEtape1Ecrire', 'ResEtape2Ecrire'
  FROM pupils_g6),
pres AS (
  SELECT sujet, Organisme, AnneePrediction, Precision,
         bool_or(m1 IS NOT NULL AND NOT (CAST(m1 AS VARCHAR) IN ('nan', '-nan'))) AS h1, bool_or(m2 IS NOT NULL AND NOT (CAST(m2 AS VARCHAR) IN ('nan', '-nan'))) AS h2
  FROM src GROUP BY sujet, Organisme, AnneePrediction, Precision),
j AS (
  SELECT s.*, CASE s.Precision WHEN '0' THEN 0 WHEN '1' THEN CASE WHEN p.h1 THEN 1 ELSE 0 END
                               WHEN '2' THEN CASE WHEN p.h2 THEN 2 WHEN p.h1 THEN 1 ELSE 0 END END AS k
  FROM src s JOIN pres p ON s.sujet = p.sujet AND s.Organisme IS NOT DISTINCT FROM p.Organisme
   AND s.AnneePrediction IS NOT DISTINCT FROM p.AnneePrediction AND s.Precision IS NOT DISTINCT FROM p.Precision),
v AS (SELECT *, CASE k WHEN 0 THEN c0 WHEN 1 THEN c1 WHEN 2 THEN c2 END AS mark_column,
             CASE k WHEN 0 THEN m0 WHEN 1 THEN m1 WHEN 2 THEN m2 END AS raw_mark FROM j)
SELECT sujet, Organisme, AnneePrediction, Precision, Fiche, mark_column,
       CASE WHEN (CAST(raw_mark AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE raw_mark END AS mark
FROM v
