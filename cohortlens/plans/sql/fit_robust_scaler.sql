-- Median centre and max-minus-min scale per cohort and feature on distinct history rows.
WITH r AS (SELECT DISTINCT * FROM pupils_g4),
t AS (SELECT * FROM r WHERE TypeDataset IS NULL),
a AS (SELECT Organisme, AnneePrediction, Precision,
       quantile_cont(CASE WHEN (CAST(ResultatFinal3eCommuniquer AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eCommuniquer END, 0.5) AS c0, max(CASE WHEN (CAST(ResultatFinal3eCommuniquer AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eCommuniquer END) - min(CASE WHEN (CAST(ResultatFinal3eCommuniquer AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eCommuniquer END) AS s0,
       quantile_cont(CASE WHEN (CAST(ResultatFinal3eLire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eLire END, 0.5) AS c1, max(CASE WHEN (CAST(ResultatFinal3eLire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eLire END) - min(CASE WHEN (CAST(ResultatFinal3eLire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eLire END) AS s1,
       quantile_cont(CASE WHEN (CAST(ResultatFinal3eEcrire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eEcrire END, 0.5) AS c2, max(CASE WHEN (CAST(ResultatFinal3eEcrire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eEcrire END) - min(CASE WHEN (CAST(ResultatFinal3eEcrire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eEcrire END) AS s2,
       quantile_cont(CASE WHEN (CAST(ResultatFinal3eResoudre AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eResoudre END, 0.5) AS c3, max(CASE WHEN (CAST(ResultatFinal3eResoudre AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eResoudre END) - min(CASE WHEN (CAST(ResultatFinal3eResoudre AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eResoudre END) AS s3,
       quantile_cont(CASE WHEN (CAST(ResultatFinal3eRaisonner AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eRaisonner END, 0.5) AS c4, max(CASE WHEN (CAST(ResultatFinal3eRaisonner AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eRaisonner END) - min(CASE WHEN (CAST(ResultatFinal3eRaisonner AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eRaisonner END) AS s4,
       quantile_cont(CASE WHEN (CAST(NbAbsencesMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesMotivees3e END, 0.5) AS c5, max(CASE WHEN (CAST(NbAbsencesMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesMotivees3e END) - min(CASE WHEN (CAST(NbAbsencesMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesMotivees3e END) AS s5,
       quantile_cont(CASE WHEN (CAST(NbAbsencesNonMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesNonMotivees3e END, 0.5) AS c6, max(CASE WHEN (CAST(NbAbsencesNonMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesNonMotivees3e END) - min(CASE WHEN (CAST(NbAbsencesNonMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesNonMotivees3e END) AS s6,
       quantile_cont(CASE WHEN (CAST(NbRetards3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbRetards3e END, 0.5) AS c7, max(CASE WHEN (CAST(NbRetards3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbRetards3e END) - min(CASE WHEN (CAST(NbRetards3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbRetards3e END) AS s7
      FROM t GROUP BY Organisme, AnneePrediction, Precision)
SELECT Organisme, AnneePrediction, Precision, 'ResultatFinal3eCommuniquer' AS feature, c0 AS center, CASE WHEN s0 = 0 THEN 1.0 ELSE s0 END AS scale FROM a
UNION ALL
SELECT Organisme, AnneePrediction, Precision, 'ResultatFinal3eLire' AS feature, c1 AS center, CASE WHEN s1 = 0 THEN 1.0 ELSE s1 END AS scale FROM a
UNION ALL
SELECT Organisme, AnneePrediction, Precision, 'ResultatFinal3eEcrire' AS feature, c2 AS center, CASE WHEN s2 = 0 THEN 1.0 ELSE s2 END AS scale FROM a
UNION ALL
SELECT Organisme, AnneePrediction, Precision, 'ResultatFinal3eResoudre' AS feature, c3 AS center, CASE WHEN s3 = 0 THEN 1.0 ELSE s3 END AS scale FROM a
UNION ALL
SELECT Organisme, AnneePrediction, Precision, 'ResultatFinal3eRaisonner' AS feature, c4 AS center, CASE WHEN s4 = 0 THEN 1.0 ELSE s4 END AS scale FROM a
UNION ALL
SELECT Organisme, AnneePrediction, Precision, 'NbAbsencesMotivees3e' AS feature, c5 AS center, CASE WHEN s5 = 0 THEN 1.0 ELSE s5 END AS scale FROM a
UNION ALL
SELECT Organisme, AnneePrediction, Precision, 'NbAbsencesNonMotivees3e' AS feature, c6 AS center, CASE WHEN s6 = 0 THEN 1.0 ELSE s6 END AS scale FROM a
UNION ALL
SELECT Organisme, AnneePrediction, Precision, 'NbRetards3e' AS feature, c7 AS center, CASE WHEN s7 = 0 THEN 1.0 ELSE s7 END AS scale FROM a
