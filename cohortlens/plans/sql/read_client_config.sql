-- Every configuration row with its eight typed columns.
SELECT IdClient, Annee, CutOffPrediction, ScoreFNR, ScoreTPE,
       CAST(DatePrevu1erePrediction AS TIMESTAMP) AS DatePrevu1erePrediction,
       CAST(DatePrevu2ePrediction AS TIMESTAMP) AS DatePrevu2ePrediction,
       CAST(DatePrevu3ePrediction AS TIMESTAMP) AS DatePrevu3ePrediction
FROM client_config
