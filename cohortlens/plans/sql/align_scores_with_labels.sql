-- Grade 4 test labels and the latest 'lrw' scores, full outer match on the pupil keys.
WITH l AS (SELECT DISTINCT Organisme, AnneePrediction, Precision, Fiche,
                  CASE WHEN (CAST(IndEchecEcritureExamen AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE IndEchecEcritureExamen END AS label
           FROM pupils_g4 WHERE TypeDataset = 'Test'),
d AS (SELECT * FROM model_scores WHERE sujet = 'ERE4P' AND methode = 'lrw'),
r AS (SELECT *, row_number() OVER (PARTITION BY Organisme, AnneePrediction, Precision, Fiche
                                   ORDER BY scored_at DESC, score_id DESC) AS rn FROM d),
s AS (SELECT Organisme, AnneePrediction, Precision, Fiche,
             CASE WHEN (CAST(PredictionProbabilite AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE PredictionProbabilite END AS probability
      FROM r WHERE rn = 1)
SELECT coalesce(l.Organisme, s.Organisme) AS Organisme, coalesce(l.AnneePrediction, s.AnneePrediction) AS AnneePrediction,
       coalesce(l.Precision, s.Precision) AS Precision, coalesce(l.Fiche, s.Fiche) AS Fiche,
       l.label, s.probability, l.Fiche IS NOT NULL AS has_label, s.Fiche IS NOT NULL AS has_score
FROM l FULL OUTER JOIN s ON l.Organisme IS NOT DISTINCT FROM s.Organisme AND l.AnneePrediction IS NOT DISTINCT FROM s.AnneePrediction
  AND l.Precision IS NOT DISTINCT FROM s.Precision AND l.Fiche IS NOT DISTINCT FROM s.Fiche
