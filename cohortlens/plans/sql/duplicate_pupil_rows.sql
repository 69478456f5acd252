-- Repeated rows and record keys with several versions per cohort.
WITH d AS (SELECT *, count(*) AS n FROM pupils_g4 GROUP BY ALL),
k AS (SELECT IdClient, AnneePrediction, Precision, Organisme, Fiche, Annee, Ecole, Sexe, GroupeRepere,
             count(*) AS versions, sum(n) AS n
      FROM d GROUP BY IdClient, AnneePrediction, Precision, Organisme, Fiche, Annee, Ecole, Sexe, GroupeRepere)
SELECT Organisme, AnneePrediction, Precision, CAST(sum(n) AS BIGINT) AS n_rows, CAST(sum(versions) AS BIGINT) AS n_distinct_rows,
       count(*) AS n_keys, count(*) FILTER (WHERE versions >= 2) AS n_conflicting_keys
FROM k GROUP BY Organisme, AnneePrediction, Precision
