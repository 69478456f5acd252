-- Configuration of each grade 4 client and year, or the defaults.
WITH c AS (SELECT DISTINCT IdClient, AnneePrediction FROM pupils_g4 WHERE IdClient IS NOT NULL),
y AS (SELECT *, CASE WHEN regexp_matches(AnneePrediction, '^[0-9]{4}$') THEN CAST(AnneePrediction AS INTEGER) END AS yi FROM c)
SELECT y.IdClient, y.AnneePrediction,
       CASE WHEN k.IdClient IS NULL THEN 50 ELSE k.CutOffPrediction END AS cut_off,
       CASE WHEN k.IdClient IS NULL THEN 25 ELSE k.ScoreFNR END AS score_fnr,
       CASE WHEN k.IdClient IS NULL THEN 35 ELSE k.ScoreTPE END AS score_tpe,
       CASE WHEN k.IdClient IS NULL THEN CAST(make_date(yi, 9, 1) AS TIMESTAMP) ELSE CAST(k.DatePrevu1erePrediction AS TIMESTAMP) END AS date_1,
       CASE WHEN k.IdClient IS NULL THEN CAST(make_date(yi, 12, 15) AS TIMESTAMP) ELSE CAST(k.DatePrevu2ePrediction AS TIMESTAMP) END AS date_2,
       CASE WHEN k.IdClient IS NULL THEN CAST(make_date(yi + 1, 4, 15) AS TIMESTAMP) ELSE CAST(k.DatePrevu3ePrediction AS TIMESTAMP) END AS date_3,
       k.IdClient IS NULL AS is_default
FROM y LEFT JOIN client_config k ON y.IdClient = k.IdClient AND y.AnneePrediction = k.Annee
