-- Planned prediction dates of each configuration row, defaults where missing.
WITH c AS (SELECT *, CAST(Annee AS INTEGER) AS yi FROM client_config WHERE regexp_matches(Annee, '^[0-9]{4}$'))
SELECT IdClient, Annee,
       coalesce(CAST(DatePrevu1erePrediction AS TIMESTAMP), CAST(make_date(yi, 9, 1) AS TIMESTAMP)) AS date_1,
       coalesce(CAST(DatePrevu2ePrediction AS TIMESTAMP), CAST(make_date(yi, 12, 15) AS TIMESTAMP)) AS date_2,
       coalesce(CAST(DatePrevu3ePrediction AS TIMESTAMP), CAST(make_date(yi + 1, 4, 15) AS TIMESTAMP)) AS date_3,
       CAST((DatePrevu1erePrediction IS NULL)::INTEGER + (DatePrevu2ePrediction IS NULL)::INTEGER
            + (DatePrevu3ePrediction IS NULL)::INTEGER AS INTEGER) AS n_defaulted
FROM c
