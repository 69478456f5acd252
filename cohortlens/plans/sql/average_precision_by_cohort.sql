-- Average precision and trapezoid precision-recall area over the distinct scores.
WITH r AS (SELECT DISTINCT * FROM pupils_g4),
e AS (
  SELECT Organisme, AnneePrediction, Precision,
         CASE WHEN (CAST(IndEchecEcritureExamen AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE IndEchecEcritureExamen END AS y,
         CASE WHEN (CAST(PredictionProbabilite AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE PredictionProbabilite END AS p
  FROM r WHERE TypeDataset = 'Test'),
ev AS (SELECT * FROM e WHERE y IN (0, 1) AND p IS NOT NULL),
pts AS (SELECT Organisme, AnneePrediction, Precision, p AS v,
               CAST(count(*) FILTER (WHERE y = 1) AS DOUBLE) AS pos, CAST(count(*) FILTER (WHERE y = 0) AS DOUBLE) AS neg
        FROM ev GROUP BY Organisme, AnneePrediction, Precision, p),
cum AS (SELECT *, sum(pos) OVER w AS ctp, sum(neg) OVER w AS cfp FROM pts
        WINDOW w AS (PARTITION BY Organisme, AnneePrediction, Precision ORDER BY v DESC
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
q AS (SELECT *, ctp / (ctp + cfp) AS prec,
             CASE WHEN (ctp - pos) + (cfp - neg) = 0 THEN 1.0 ELSE (ctp - pos) / ((ctp - pos) + (cfp - neg)) END AS prev FROM cum)
SELECT Organisme, AnneePrediction, Precision, CAST(sum(pos) AS BIGINT) AS n_pos,
       CASE WHEN sum(pos) > 0 THEN sum(pos * prec) / sum(pos) END AS average_precision,
       CASE WHEN sum(pos) > 0 THEN sum(pos * (prec + prev) / 2) / sum(pos) END AS pr_auc
FROM q GROUP BY Organisme, AnneePrediction, Precision
