-- Confusion counts per method and grade 4 cohort over labelled latest scores.
WITH j AS (SELECT * FROM {{parts/labelled_latest_scores}} q WHERE sujet = 'ERE4P')
SELECT methode, Organisme, AnneePrediction, Precision,
       count(*) FILTER (WHERE label = 0 AND NOT probability > 0.5::DOUBLE) AS tn,
       count(*) FILTER (WHERE label = 0 AND probability > 0.5::DOUBLE) AS fp,
       count(*) FILTER (WHERE label = 1 AND NOT probability > 0.5::DOUBLE) AS fn,
       count(*) FILTER (WHERE label = 1 AND probability > 0.5::DOUBLE) AS tp
FROM j GROUP BY methode, Organisme, AnneePrediction, Precision
