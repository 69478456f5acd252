-- Latest score in [0, 1] per pupil and method, matched with a consistent test label.
WITH s AS (SELECT * FROM {{latest_score_per_pupil}} q WHERE probability BETWEEN 0 AND 1),
l0 AS (SELECT 'ERE4P' AS sujet, Organisme, AnneePrediction, Precision, Fiche,
              CASE WHEN (CAST(IndEchecEcritureExamen AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE IndEchecEcritureExamen END AS label
       FROM pupils_g4 WHERE TypeDataset = 'Test'
       UNION ALL
       SELECT 'ERE6P', Organisme, AnneePrediction, Precision, Fiche,
              CASE WHEN (CAST(IndEchecEcritureExamen AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE IndEchecEcritureExamen END
       FROM pupils_g6 WHERE TypeDataset = 'Test'),
l AS (SELECT sujet, Organisme, AnneePrediction, Precision, Fiche, min(label) AS label FROM l0 WHERE label IN (0, 1)
      GROUP BY sujet, Organisme, AnneePrediction, Precision, Fiche HAVING min(label) = max(label))
SELECT s.*, l.label FROM s JOIN l USING (sujet, Organisme, AnneePrediction, Precision, Fiche)
