-- Per-moment limits on fnr (at most) and MCC (at least) at 0.5.
WITH m AS (SELECT * FROM {{binary_metrics}}),
l AS (SELECT *, CASE Precision WHEN '0' THEN 0.40 WHEN '1' THEN 0.35 WHEN '2' THEN 0.35 END::DOUBLE AS fnr_limit,
             CASE WHEN Precision IN ('0', '1', '2') THEN 0.15 END::DOUBLE AS mcc_limit FROM m)
SELECT Organisme, AnneePrediction, Precision, fnr, mcc, fnr_limit, mcc_limit,
       coalesce(fnr <= fnr_limit AND mcc >= mcc_limit, false) AS passed
FROM l
