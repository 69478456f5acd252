-- Real failures caught at 0.5 per mark zone (fill off), with a total row; cohorts
-- with a null mark among their evaluation rows are left out.
WITH z AS (SELECT DISTINCT * FROM {{parts/grade4_zoned_rows}} q WHERE TypeDataset = 'Test'),
e AS (SELECT *, CASE WHEN (CAST(PredictionProbabilite AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE PredictionProbabilite END AS p FROM z),
ev AS (SELECT * FROM e WHERE label IN (0, 1) AND p IS NOT NULL),
ok AS (SELECT Organisme, AnneePrediction, Precision FROM ev GROUP BY Organisme, AnneePrediction, Precision
       HAVING count(*) FILTER (WHERE mark IS NULL) = 0),
names AS (SELECT * FROM (VALUES ('zone_1'), ('zone_2'), ('zone_3'), ('pass'), ('total')) t(zone)),
g AS (
  SELECT ok.Organisme, ok.AnneePrediction, ok.Precision, names.zone,
         count(ev.label) FILTER (WHERE ev.label = 1 AND (names.zone = 'total' OR ev.zone_open = names.zone)) AS actual,
         count(ev.label) FILTER (WHERE ev.label = 1 AND ev.p > 0.5::DOUBLE
                                 AND (names.zone = 'total' OR ev.zone_open = names.zone)) AS predicted
  FROM ok CROSS JOIN names
  LEFT JOIN ev ON ok.Organisme IS NOT DISTINCT FROM ev.Organisme AND ok.AnneePrediction IS NOT DISTINCT FROM ev.AnneePrediction
   AND ok.Precision IS NOT DISTINCT FROM ev.Precision
  GROUP BY ok.Organisme, ok.AnneePrediction, ok.Precision, names.zone)
SELECT Organisme, AnneePrediction, Precision, zone, actual, predicted,
       CASE WHEN actual > 0 THEN predicted * 100.0 / actual ELSE 0.0 END AS percent
FROM g
