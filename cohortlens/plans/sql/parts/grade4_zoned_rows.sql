-- Every grade 4 row with its moment's mark, band and zones (fill on and off).
WITH j AS (
  SELECT r.*, c.k,
         CASE c.k WHEN 0 THEN 'ResultatFinal3eEcrire' WHEN 1 THEN 'RESULTAT_ECRITURE_ETAPE_1_4E_ANNEE'
                  WHEN 2 THEN 'RESULTAT_ECRITURE_ETAPE_2_4E_ANNEE' END AS mark_column,
         CASE c.k WHEN 0 THEN ResultatFinal3eEcrire WHEN 1 THEN RESULTAT_ECRITURE_ETAPE_1_4E_ANNEE
                  WHEN 2 THEN RESULTAT_ECRITURE_ETAPE_2_4E_ANNEE END AS raw_mark
  FROM pupils_g4 r JOIN {{parts/grade4_mark_choice}} c
    ON r.Organisme IS NOT DISTINCT FROM c.Organisme AND r.AnneePrediction IS NOT DISTINCT FROM c.AnneePrediction
   AND r.Precision IS NOT DISTINCT FROM c.Precision),
m AS (SELECT *, CASE WHEN (CAST(raw_mark AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE raw_mark END AS mark,
             CASE WHEN (CAST(IndEchecEcritureExamen AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE IndEchecEcritureExamen END AS label FROM j),
b AS (SELECT *, CASE WHEN mark >= 0 AND mark <= 59 THEN 1 WHEN mark > 59 AND mark <= 73 THEN 2
                     WHEN mark > 73 AND mark <= 100 THEN 3 END AS band FROM m)
SELECT *,
       CASE WHEN label = 0 THEN 'pass' ELSE 'zone_' || CAST(coalesce(band, 1) AS VARCHAR) END AS zone_filled,
       CASE WHEN label = 0 THEN 4 ELSE coalesce(band, 1) END AS order_filled,
       CASE WHEN label = 0 THEN 'pass' WHEN band IS NOT NULL THEN 'zone_' || CAST(band AS VARCHAR) END AS zone_open
FROM b
