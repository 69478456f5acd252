-- Spread of the distinct test rows of each cohort over the zones (fill on).
WITH z AS (SELECT DISTINCT * FROM {{parts/grade4_zoned_rows}} q WHERE TypeDataset = 'Test'),
c AS (SELECT Organisme, AnneePrediction, Precision, count(*) AS zoned FROM z GROUP BY Organisme, AnneePrediction, Precision),
n AS (SELECT Organisme, AnneePrediction, Precision, zone_filled AS zone, count(*) AS n FROM z
      GROUP BY Organisme, AnneePrediction, Precision, zone_filled),
names AS (SELECT * FROM (VALUES ('zone_1'), ('zone_2'), ('zone_3'), ('pass')) t(zone))
SELECT c.Organisme, c.AnneePrediction, c.Precision, names.zone, coalesce(n.n, 0) AS n,
       coalesce(n.n, 0) * 1.0 / c.zoned AS share
FROM c CROSS JOIN names LEFT JOIN n ON c.Organisme IS NOT DISTINCT FROM n.Organisme
  AND c.AnneePrediction IS NOT DISTINCT FROM n.AnneePrediction AND c.Precision IS NOT DISTINCT FROM n.Precision
  AND names.zone = n.zone
