-- Real failure count and rate per subject, cohort and school year, on distinct rows.
WITH u AS (
  SELECT 'ERE4P' AS sujet, Organisme, AnneePrediction, Precision, Annee, Fiche,
         CASE WHEN (CAST(IndEchecEcritureExamen AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE IndEchecEcritureExamen END AS y
  FROM (SELECT DISTINCT * FROM pupils_g4) a
  UNION ALL
  SELECT 'ERE6P', Organisme, AnneePrediction, Precision, Annee, Fiche,
         CASE WHEN (CAST(IndEchecEcritureExamen AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE IndEchecEcritureExamen END
  FROM (SELECT DISTINCT * FROM pupils_g6) b),
g AS (SELECT sujet, Organisme, AnneePrediction, Precision, Annee, count(DISTINCT Fiche) AS n_pupils,
             count(*) FILTER (WHERE y IN (0, 1)) AS n_labelled, count(*) FILTER (WHERE y = 1) AS n_failed
      FROM u GROUP BY sujet, Organisme, AnneePrediction, Precision, Annee)
SELECT *, CASE WHEN n_labelled > 0 THEN n_failed * 1.0 / n_labelled END AS failure_rate FROM g
