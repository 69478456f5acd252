-- Label against exam result and pass mark per subject and year.
WITH u AS (
  SELECT 'ERE4P' AS sujet, AnneePrediction,
         CASE WHEN (CAST(IndEchecEcritureExamen AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE IndEchecEcritureExamen END AS y,
         CASE WHEN (CAST(ResultatExamen AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatExamen END AS res,
         CASE WHEN (CAST(NotePassageExamenEcriture AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NotePassageExamenEcriture END AS pass,
         CASE WHEN (CAST(IndEchecEcritureExamenOriginal AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE IndEchecEcritureExamenOriginal END AS orig
  FROM pupils_g4
  UNION ALL
  SELECT 'ERE6P', AnneePrediction,
         CASE WHEN (CAST(IndEchecEcritureExamen AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE IndEchecEcritureExamen END,
         CASE WHEN (CAST(ResExamen AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResExamen END,
         CASE WHEN (CAST(NotePassageExamenEcriture AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NotePassageExamenEcriture END,
         CASE WHEN (CAST(IndEchecEcritureExamenOriginal AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE IndEchecEcritureExamenOriginal END
  FROM pupils_g6),
c AS (SELECT * FROM u WHERE y IS NOT NULL AND res IS NOT NULL AND pass IS NOT NULL)
SELECT sujet, AnneePrediction, count(*) AS n_checked,
       count(*) FILTER (WHERE NOT ((y = 1 AND res < pass) OR (y = 0 AND NOT res < pass))) AS n_inconsistent,
       count(*) FILTER (WHERE orig IS NOT NULL AND y <> orig) AS n_label_changed
FROM c GROUP BY sujet, AnneePrediction
