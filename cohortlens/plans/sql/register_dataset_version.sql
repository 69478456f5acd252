-- First version of every grade 4 cohort in an empty store.
SELECT Organisme, AnneePrediction, Precision, 'raw' AS stage, 'none' AS split, CAST(1 AS BIGINT) AS version,
       count(*) AS n_rows
FROM pupils_g4 GROUP BY Organisme, AnneePrediction, Precision
