-- Best threshold per grade 4 cohort (naive sweep), its counts, fnr, MCC and
-- the percent of real failures caught there in each mark zone (fill off).
WITH z AS (SELECT DISTINCT * FROM {{parts/grade4_zoned_rows}} q WHERE TypeDataset = 'Test'),
e AS (SELECT Organisme, AnneePrediction, Precision, label AS y, zone_open AS zone,
             CASE WHEN (CAST(PredictionProbabilite AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE PredictionProbabilite END AS p FROM z),
ev AS (SELECT * FROM e WHERE y IN (0, 1) AND p IS NOT NULL),
g AS (SELECT CAST(i AS INTEGER) AS i, CAST(i AS DOUBLE) * CAST(0.02 AS DOUBLE) AS threshold FROM range(51) t(i)),
c AS (
  SELECT Organisme, AnneePrediction, Precision, i, threshold,
         count(*) FILTER (WHERE y = 0 AND NOT p > threshold) AS tn,
         count(*) FILTER (WHERE y = 0 AND p > threshold) AS fp,
         count(*) FILTER (WHERE y = 1 AND NOT p > threshold) AS fn,
         count(*) FILTER (WHERE y = 1 AND p > threshold) AS tp
  FROM ev CROSS JOIN g GROUP BY Organisme, AnneePrediction, Precision, i, threshold),
w AS (SELECT *, CASE WHEN tp + fn > 0 THEN fn * 1.0 / (tp + fn) END AS fnr,
             (tp + fp) * 1.0 / (tp + fp + tn + fn) AS rate FROM c),
s AS (SELECT *, 9 * fnr * fnr + rate * rate AS ws FROM w),
lo AS (SELECT Organisme, AnneePrediction, Precision, min(ws) AS ws FROM s GROUP BY Organisme, AnneePrediction, Precision),
best AS (SELECT s.Organisme, s.AnneePrediction, s.Precision, min(s.i) FILTER (WHERE s.ws = lo.ws) AS best_index
         FROM s JOIN lo ON s.Organisme IS NOT DISTINCT FROM lo.Organisme
          AND s.AnneePrediction IS NOT DISTINCT FROM lo.AnneePrediction AND s.Precision IS NOT DISTINCT FROM lo.Precision
         GROUP BY s.Organisme, s.AnneePrediction, s.Precision),
atb AS (SELECT b.Organisme, b.AnneePrediction, b.Precision, b.best_index, s.threshold, s.tn, s.fp, s.fn, s.tp, s.fnr,
              CASE WHEN CAST(s.tp + s.fp AS DOUBLE) * (s.tp + s.fn) * (s.tn + s.fp) * (s.tn + s.fn) = 0 THEN 0.0
                   ELSE (CAST(s.tp AS DOUBLE) * s.tn - CAST(s.fp AS DOUBLE) * s.fn)
                        / sqrt(CAST(s.tp + s.fp AS DOUBLE) * (s.tp + s.fn) * (s.tn + s.fp) * (s.tn + s.fn)) END AS mcc
       FROM best b LEFT JOIN s ON b.Organisme IS NOT DISTINCT FROM s.Organisme
        AND b.AnneePrediction IS NOT DISTINCT FROM s.AnneePrediction AND b.Precision IS NOT DISTINCT FROM s.Precision
        AND s.i = b.best_index),
rz AS (SELECT a.Organisme, a.AnneePrediction, a.Precision,
              count(*) FILTER (WHERE ev.y = 1 AND ev.zone = 'zone_1') AS a1,
              count(*) FILTER (WHERE ev.y = 1 AND ev.zone = 'zone_1' AND ev.p > a.threshold) AS p1,
              count(*) FILTER (WHERE ev.y = 1 AND ev.zone = 'zone_2') AS a2,
              count(*) FILTER (WHERE ev.y = 1 AND ev.zone = 'zone_2' AND ev.p > a.threshold) AS p2,
              count(*) FILTER (WHERE ev.y = 1 AND ev.zone = 'zone_3') AS a3,
              count(*) FILTER (WHERE ev.y = 1 AND ev.zone = 'zone_3' AND ev.p > a.threshold) AS p3
       FROM atb a JOIN ev ON a.Organisme IS NOT DISTINCT FROM ev.Organisme
        AND a.AnneePrediction IS NOT DISTINCT FROM ev.AnneePrediction AND a.Precision IS NOT DISTINCT FROM ev.Precision
       GROUP BY a.Organisme, a.AnneePrediction, a.Precision)
SELECT a.Organisme, a.AnneePrediction, a.Precision, a.best_index, a.threshold, a.tn, a.fp, a.fn, a.tp, a.fnr, a.mcc,
       CASE WHEN rz.a1 > 0 THEN rz.p1 * 100.0 / rz.a1 ELSE 0.0 END AS recall_zone_1,
       CASE WHEN rz.a2 > 0 THEN rz.p2 * 100.0 / rz.a2 ELSE 0.0 END AS recall_zone_2,
       CASE WHEN rz.a3 > 0 THEN rz.p3 * 100.0 / rz.a3 ELSE 0.0 END AS recall_zone_3
FROM atb a JOIN rz ON a.Organisme IS NOT DISTINCT FROM rz.Organisme
  AND a.AnneePrediction IS NOT DISTINCT FROM rz.AnneePrediction AND a.Precision IS NOT DISTINCT FROM rz.Precision
