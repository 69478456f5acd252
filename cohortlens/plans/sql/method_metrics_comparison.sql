-- Confusion counts, fnr and MCC per subject, method and year over labelled latest scores.
WITH j AS (SELECT * FROM {{parts/labelled_latest_scores}} q),
c AS (SELECT sujet, methode, AnneePrediction,
             count(*) FILTER (WHERE label = 0 AND NOT probability > 0.5::DOUBLE) AS tn,
             count(*) FILTER (WHERE label = 0 AND probability > 0.5::DOUBLE) AS fp,
             count(*) FILTER (WHERE label = 1 AND NOT probability > 0.5::DOUBLE) AS fn,
             count(*) FILTER (WHERE label = 1 AND probability > 0.5::DOUBLE) AS tp
      FROM j GROUP BY sujet, methode, AnneePrediction)
SELECT *, CASE WHEN tp + fn > 0 THEN fn * 1.0 / (tp + fn) END AS fnr,
       CASE WHEN CAST(tp + fp AS DOUBLE) * (tp + fn) * (tn + fp) * (tn + fn) = 0 THEN 0.0
            ELSE (CAST(tp AS DOUBLE) * tn - CAST(fp AS DOUBLE) * fn)
                 / sqrt(CAST(tp + fp AS DOUBLE) * (tp + fn) * (tn + fp) * (tn + fn)) END AS mcc
FROM c
