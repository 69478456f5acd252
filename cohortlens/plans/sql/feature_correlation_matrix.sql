-- Pearson correlation of every ordered pair of marks, absences and label per year.
WITH d AS (SELECT DISTINCT * FROM pupils_g4 WHERE IndEchecEcritureExamen IN (0, 1))
SELECT AnneePrediction, var_a, var_b, n, CASE WHEN n >= 2 AND NOT (CAST(r AS VARCHAR) IN ('nan', '-nan')) THEN r END AS correlation FROM (
SELECT AnneePrediction, 'ResultatFinal3eCommuniquer' AS var_a, 'ResultatFinal3eLire' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(ResultatFinal3eCommuniquer AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eCommuniquer END IS NOT NULL AND CASE WHEN (CAST(ResultatFinal3eLire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eLire END IS NOT NULL) AS n, corr(CASE WHEN (CAST(ResultatFinal3eCommuniquer AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eCommuniquer END, CASE WHEN (CAST(ResultatFinal3eLire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eLire END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'ResultatFinal3eLire' AS var_a, 'ResultatFinal3eCommuniquer' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(ResultatFinal3eCommuniquer AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eCommuniquer END IS NOT NULL AND CASE WHEN (CAST(ResultatFinal3eLire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eLire END IS NOT NULL) AS n, corr(CASE WHEN (CAST(ResultatFinal3eCommuniquer AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eCommuniquer END, CASE WHEN (CAST(ResultatFinal3eLire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eLire END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'ResultatFinal3eCommuniquer' AS var_a, 'ResultatFinal3eEcrire' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(ResultatFinal3eCommuniquer AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eCommuniquer END IS NOT NULL AND CASE WHEN (CAST(ResultatFinal3eEcrire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eEcrire END IS NOT NULL) AS n, corr(CASE WHEN (CAST(ResultatFinal3eCommuniquer AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eCommuniquer END, CASE WHEN (CAST(ResultatFinal3eEcrire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eEcrire END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'ResultatFinal3eEcrire' AS var_a, 'ResultatFinal3eCommuniquer' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(ResultatFinal3eCommuniquer AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eCommuniquer END IS NOT NULL AND CASE WHEN (CAST(ResultatFinal3eEcrire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eEcrire END IS NOT NULL) AS n, corr(CASE WHEN (CAST(ResultatFinal3eCommuniquer AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eCommuniquer END, CASE WHEN (CAST(ResultatFinal3eEcrire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eEcrire END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'ResultatFinal3eCommuniquer' AS var_a, 'ResultatFinal3eResoudre' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(ResultatFinal3eCommuniquer AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eCommuniquer END IS NOT NULL AND CASE WHEN (CAST(ResultatFinal3eResoudre AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eResoudre END IS NOT NULL) AS n, corr(CASE WHEN (CAST(ResultatFinal3eCommuniquer AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eCommuniquer END, CASE WHEN (CAST(ResultatFinal3eResoudre AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eResoudre END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'ResultatFinal3eResoudre' AS var_a, 'ResultatFinal3eCommuniquer' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(ResultatFinal3eCommuniquer AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eCommuniquer END IS NOT NULL AND CASE WHEN (CAST(ResultatFinal3eResoudre AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eResoudre END IS NOT NULL) AS n, corr(CASE WHEN (CAST(ResultatFinal3eCommuniquer AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eCommuniquer END, CASE WHEN (CAST(ResultatFinal3eResoudre AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eResoudre END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'ResultatFinal3eCommuniquer' AS var_a, 'ResultatFinal3eRaisonner' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(ResultatFinal3eCommuniquer AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eCommuniquer END IS NOT NULL AND CASE WHEN (CAST(ResultatFinal3eRaisonner AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eRaisonner END IS NOT NULL) AS n, corr(CASE WHEN (CAST(ResultatFinal3eCommuniquer AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eCommuniquer END, CASE WHEN (CAST(ResultatFinal3eRaisonner AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eRaisonner END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'ResultatFinal3eRaisonner' AS var_a, 'ResultatFinal3eCommuniquer' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(ResultatFinal3eCommuniquer AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eCommuniquer END IS NOT NULL AND CASE WHEN (CAST(ResultatFinal3eRaisonner AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eRaisonner END IS NOT NULL) AS n, corr(CASE WHEN (CAST(ResultatFinal3eCommuniquer AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eCommuniquer END, CASE WHEN (CAST(ResultatFinal3eRaisonner AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eRaisonner END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'ResultatFinal3eCommuniquer' AS var_a, 'NbAbsencesMotivees3e' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(ResultatFinal3eCommuniquer AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eCommuniquer END IS NOT NULL AND CASE WHEN (CAST(NbAbsencesMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesMotivees3e END IS NOT NULL) AS n, corr(CASE WHEN (CAST(ResultatFinal3eCommuniquer AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eCommuniquer END, CASE WHEN (CAST(NbAbsencesMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesMotivees3e END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'NbAbsencesMotivees3e' AS var_a, 'ResultatFinal3eCommuniquer' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(ResultatFinal3eCommuniquer AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eCommuniquer END IS NOT NULL AND CASE WHEN (CAST(NbAbsencesMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesMotivees3e END IS NOT NULL) AS n, corr(CASE WHEN (CAST(ResultatFinal3eCommuniquer AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eCommuniquer END, CASE WHEN (CAST(NbAbsencesMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesMotivees3e END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'ResultatFinal3eCommuniquer' AS var_a, 'NbAbsencesNonMotivees3e' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(ResultatFinal3eCommuniquer AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eCommuniquer END IS NOT NULL AND CASE WHEN (CAST(NbAbsencesNonMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesNonMotivees3e END IS NOT NULL) AS n, corr(CASE WHEN (CAST(ResultatFinal3eCommuniquer AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eCommuniquer END, CASE WHEN (CAST(NbAbsencesNonMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesNonMotivees3e END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'NbAbsencesNonMotivees3e' AS var_a, 'ResultatFinal3eCommuniquer' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(ResultatFinal3eCommuniquer AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eCommuniquer END IS NOT NULL AND CASE WHEN (CAST(NbAbsencesNonMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesNonMotivees3e END IS NOT NULL) AS n, corr(CASE WHEN (CAST(ResultatFinal3eCommuniquer AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eCommuniquer END, CASE WHEN (CAST(NbAbsencesNonMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesNonMotivees3e END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'ResultatFinal3eCommuniquer' AS var_a, 'NbRetards3e' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(ResultatFinal3eCommuniquer AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eCommuniquer END IS NOT NULL AND CASE WHEN (CAST(NbRetards3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbRetards3e END IS NOT NULL) AS n, corr(CASE WHEN (CAST(ResultatFinal3eCommuniquer AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eCommuniquer END, CASE WHEN (CAST(NbRetards3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbRetards3e END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'NbRetards3e' AS var_a, 'ResultatFinal3eCommuniquer' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(ResultatFinal3eCommuniquer AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eCommuniquer END IS NOT NULL AND CASE WHEN (CAST(NbRetards3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbRetards3e END IS NOT NULL) AS n, corr(CASE WHEN (CAST(ResultatFinal3eCommuniquer AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eCommuniquer END, CASE WHEN (CAST(NbRetards3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbRetards3e END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'ResultatFinal3eCommuniquer' AS var_a, 'IndEchecEcritureExamen' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(ResultatFinal3eCommuniquer AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eCommuniquer END IS NOT NULL AND CASE WHEN (CAST(IndEchecEcritureExamen AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE IndEchecEcritureExamen END IS NOT NULL) AS n, corr(CASE WHEN (CAST(ResultatFinal3eCommuniquer AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eCommuniquer END, CASE WHEN (CAST(IndEchecEcritureExamen AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE IndEchecEcritureExamen END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'IndEchecEcritureExamen' AS var_a, 'ResultatFinal3eCommuniquer' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(ResultatFinal3eCommuniquer AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eCommuniquer END IS NOT NULL AND CASE WHEN (CAST(IndEchecEcritureExamen AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE IndEchecEcritureExamen END IS NOT NULL) AS n, corr(CASE WHEN (CAST(ResultatFinal3eCommuniquer AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eCommuniquer END, CASE WHEN (CAST(IndEchecEcritureExamen AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE IndEchecEcritureExamen END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'ResultatFinal3eLire' AS var_a, 'ResultatFinal3eEcrire' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(ResultatFinal3eLire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eLire END IS NOT NULL AND CASE WHEN (CAST(ResultatFinal3eEcrire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eEcrire END IS NOT NULL) AS n, corr(CASE WHEN (CAST(ResultatFinal3eLire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eLire END, CASE WHEN (CAST(ResultatFinal3eEcrire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eEcrire END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'ResultatFinal3eEcrire' AS var_a, 'ResultatFinal3eLire' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(ResultatFinal3eLire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eLire END IS NOT NULL AND CASE WHEN (CAST(ResultatFinal3eEcrire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eEcrire END IS NOT NULL) AS n, corr(CASE WHEN (CAST(ResultatFinal3eLire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eLire END, CASE WHEN (CAST(ResultatFinal3eEcrire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eEcrire END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'ResultatFinal3eLire' AS var_a, 'ResultatFinal3eResoudre' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(ResultatFinal3eLire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eLire END IS NOT NULL AND CASE WHEN (CAST(ResultatFinal3eResoudre AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eResoudre END IS NOT NULL) AS n, corr(CASE WHEN (CAST(ResultatFinal3eLire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eLire END, CASE WHEN (CAST(ResultatFinal3eResoudre AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eResoudre END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'ResultatFinal3eResoudre' AS var_a, 'ResultatFinal3eLire' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(ResultatFinal3eLire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eLire END IS NOT NULL AND CASE WHEN (CAST(ResultatFinal3eResoudre AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eResoudre END IS NOT NULL) AS n, corr(CASE WHEN (CAST(ResultatFinal3eLire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eLire END, CASE WHEN (CAST(ResultatFinal3eResoudre AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eResoudre END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'ResultatFinal3eLire' AS var_a, 'ResultatFinal3eRaisonner' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(ResultatFinal3eLire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eLire END IS NOT NULL AND CASE WHEN (CAST(ResultatFinal3eRaisonner AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eRaisonner END IS NOT NULL) AS n, corr(CASE WHEN (CAST(ResultatFinal3eLire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eLire END, CASE WHEN (CAST(ResultatFinal3eRaisonner AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eRaisonner END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'ResultatFinal3eRaisonner' AS var_a, 'ResultatFinal3eLire' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(ResultatFinal3eLire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eLire END IS NOT NULL AND CASE WHEN (CAST(ResultatFinal3eRaisonner AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eRaisonner END IS NOT NULL) AS n, corr(CASE WHEN (CAST(ResultatFinal3eLire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eLire END, CASE WHEN (CAST(ResultatFinal3eRaisonner AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eRaisonner END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'ResultatFinal3eLire' AS var_a, 'NbAbsencesMotivees3e' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(ResultatFinal3eLire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eLire END IS NOT NULL AND CASE WHEN (CAST(NbAbsencesMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesMotivees3e END IS NOT NULL) AS n, corr(CASE WHEN (CAST(ResultatFinal3eLire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eLire END, CASE WHEN (CAST(NbAbsencesMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesMotivees3e END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'NbAbsencesMotivees3e' AS var_a, 'ResultatFinal3eLire' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(ResultatFinal3eLire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eLire END IS NOT NULL AND CASE WHEN (CAST(NbAbsencesMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesMotivees3e END IS NOT NULL) AS n, corr(CASE WHEN (CAST(ResultatFinal3eLire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eLire END, CASE WHEN (CAST(NbAbsencesMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesMotivees3e END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'ResultatFinal3eLire' AS var_a, 'NbAbsencesNonMotivees3e' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(ResultatFinal3eLire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eLire END IS NOT NULL AND CASE WHEN (CAST(NbAbsencesNonMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesNonMotivees3e END IS NOT NULL) AS n, corr(CASE WHEN (CAST(ResultatFinal3eLire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eLire END, CASE WHEN (CAST(NbAbsencesNonMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesNonMotivees3e END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'NbAbsencesNonMotivees3e' AS var_a, 'ResultatFinal3eLire' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(ResultatFinal3eLire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eLire END IS NOT NULL AND CASE WHEN (CAST(NbAbsencesNonMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesNonMotivees3e END IS NOT NULL) AS n, corr(CASE WHEN (CAST(ResultatFinal3eLire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eLire END, CASE WHEN (CAST(NbAbsencesNonMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesNonMotivees3e END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'ResultatFinal3eLire' AS var_a, 'NbRetards3e' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(ResultatFinal3eLire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eLire END IS NOT NULL AND CASE WHEN (CAST(NbRetards3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbRetards3e END IS NOT NULL) AS n, corr(CASE WHEN (CAST(ResultatFinal3eLire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eLire END, CASE WHEN (CAST(NbRetards3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbRetards3e END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'NbRetards3e' AS var_a, 'ResultatFinal3eLire' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(ResultatFinal3eLire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eLire END IS NOT NULL AND CASE WHEN (CAST(NbRetards3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbRetards3e END IS NOT NULL) AS n, corr(CASE WHEN (CAST(ResultatFinal3eLire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eLire END, CASE WHEN (CAST(NbRetards3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbRetards3e END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'ResultatFinal3eLire' AS var_a, 'IndEchecEcritureExamen' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(ResultatFinal3eLire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eLire END IS NOT NULL AND CASE WHEN (CAST(IndEchecEcritureExamen AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE IndEchecEcritureExamen END IS NOT NULL) AS n, corr(CASE WHEN (CAST(ResultatFinal3eLire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eLire END, CASE WHEN (CAST(IndEchecEcritureExamen AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE IndEchecEcritureExamen END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'IndEchecEcritureExamen' AS var_a, 'ResultatFinal3eLire' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(ResultatFinal3eLire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eLire END IS NOT NULL AND CASE WHEN (CAST(IndEchecEcritureExamen AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE IndEchecEcritureExamen END IS NOT NULL) AS n, corr(CASE WHEN (CAST(ResultatFinal3eLire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eLire END, CASE WHEN (CAST(IndEchecEcritureExamen AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE IndEchecEcritureExamen END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'ResultatFinal3eEcrire' AS var_a, 'ResultatFinal3eResoudre' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(ResultatFinal3eEcrire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eEcrire END IS NOT NULL AND CASE WHEN (CAST(ResultatFinal3eResoudre AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eResoudre END IS NOT NULL) AS n, corr(CASE WHEN (CAST(ResultatFinal3eEcrire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eEcrire END, CASE WHEN (CAST(ResultatFinal3eResoudre AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eResoudre END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'ResultatFinal3eResoudre' AS var_a, 'ResultatFinal3eEcrire' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(ResultatFinal3eEcrire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eEcrire END IS NOT NULL AND CASE WHEN (CAST(ResultatFinal3eResoudre AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eResoudre END IS NOT NULL) AS n, corr(CASE WHEN (CAST(ResultatFinal3eEcrire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eEcrire END, CASE WHEN (CAST(ResultatFinal3eResoudre AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eResoudre END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'ResultatFinal3eEcrire' AS var_a, 'ResultatFinal3eRaisonner' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(ResultatFinal3eEcrire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eEcrire END IS NOT NULL AND CASE WHEN (CAST(ResultatFinal3eRaisonner AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eRaisonner END IS NOT NULL) AS n, corr(CASE WHEN (CAST(ResultatFinal3eEcrire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eEcrire END, CASE WHEN (CAST(ResultatFinal3eRaisonner AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eRaisonner END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'ResultatFinal3eRaisonner' AS var_a, 'ResultatFinal3eEcrire' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(ResultatFinal3eEcrire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eEcrire END IS NOT NULL AND CASE WHEN (CAST(ResultatFinal3eRaisonner AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eRaisonner END IS NOT NULL) AS n, corr(CASE WHEN (CAST(ResultatFinal3eEcrire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eEcrire END, CASE WHEN (CAST(ResultatFinal3eRaisonner AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eRaisonner END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'ResultatFinal3eEcrire' AS var_a, 'NbAbsencesMotivees3e' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(ResultatFinal3eEcrire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eEcrire END IS NOT NULL AND CASE WHEN (CAST(NbAbsencesMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesMotivees3e END IS NOT NULL) AS n, corr(CASE WHEN (CAST(ResultatFinal3eEcrire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eEcrire END, CASE WHEN (CAST(NbAbsencesMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesMotivees3e END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'NbAbsencesMotivees3e' AS var_a, 'ResultatFinal3eEcrire' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(ResultatFinal3eEcrire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eEcrire END IS NOT NULL AND CASE WHEN (CAST(NbAbsencesMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesMotivees3e END IS NOT NULL) AS n, corr(CASE WHEN (CAST(ResultatFinal3eEcrire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eEcrire END, CASE WHEN (CAST(NbAbsencesMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesMotivees3e END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'ResultatFinal3eEcrire' AS var_a, 'NbAbsencesNonMotivees3e' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(ResultatFinal3eEcrire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eEcrire END IS NOT NULL AND CASE WHEN (CAST(NbAbsencesNonMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesNonMotivees3e END IS NOT NULL) AS n, corr(CASE WHEN (CAST(ResultatFinal3eEcrire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eEcrire END, CASE WHEN (CAST(NbAbsencesNonMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesNonMotivees3e END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'NbAbsencesNonMotivees3e' AS var_a, 'ResultatFinal3eEcrire' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(ResultatFinal3eEcrire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eEcrire END IS NOT NULL AND CASE WHEN (CAST(NbAbsencesNonMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesNonMotivees3e END IS NOT NULL) AS n, corr(CASE WHEN (CAST(ResultatFinal3eEcrire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eEcrire END, CASE WHEN (CAST(NbAbsencesNonMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesNonMotivees3e END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'ResultatFinal3eEcrire' AS var_a, 'NbRetards3e' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(ResultatFinal3eEcrire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eEcrire END IS NOT NULL AND CASE WHEN (CAST(NbRetards3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbRetards3e END IS NOT NULL) AS n, corr(CASE WHEN (CAST(ResultatFinal3eEcrire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eEcrire END, CASE WHEN (CAST(NbRetards3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbRetards3e END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'NbRetards3e' AS var_a, 'ResultatFinal3eEcrire' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(ResultatFinal3eEcrire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eEcrire END IS NOT NULL AND CASE WHEN (CAST(NbRetards3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbRetards3e END IS NOT NULL) AS n, corr(CASE WHEN (CAST(ResultatFinal3eEcrire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eEcrire END, CASE WHEN (CAST(NbRetards3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbRetards3e END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'ResultatFinal3eEcrire' AS var_a, 'IndEchecEcritureExamen' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(ResultatFinal3eEcrire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eEcrire END IS NOT NULL AND CASE WHEN (CAST(IndEchecEcritureExamen AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE IndEchecEcritureExamen END IS NOT NULL) AS n, corr(CASE WHEN (CAST(ResultatFinal3eEcrire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eEcrire END, CASE WHEN (CAST(IndEchecEcritureExamen AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE IndEchecEcritureExamen END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'IndEchecEcritureExamen' AS var_a, 'ResultatFinal3eEcrire' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(ResultatFinal3eEcrire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eEcrire END IS NOT NULL AND CASE WHEN (CAST(IndEchecEcritureExamen AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE IndEchecEcritureExamen END IS NOT NULL) AS n, corr(CASE WHEN (CAST(ResultatFinal3eEcrire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eEcrire END, CASE WHEN (CAST(IndEchecEcritureExamen AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE IndEchecEcritureExamen END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'ResultatFinal3eResoudre' AS var_a, 'ResultatFinal3eRaisonner' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(ResultatFinal3eResoudre AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eResoudre END IS NOT NULL AND CASE WHEN (CAST(ResultatFinal3eRaisonner AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eRaisonner END IS NOT NULL) AS n, corr(CASE WHEN (CAST(ResultatFinal3eResoudre AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eResoudre END, CASE WHEN (CAST(ResultatFinal3eRaisonner AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eRaisonner END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'ResultatFinal3eRaisonner' AS var_a, 'ResultatFinal3eResoudre' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(ResultatFinal3eResoudre AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eResoudre END IS NOT NULL AND CASE WHEN (CAST(ResultatFinal3eRaisonner AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eRaisonner END IS NOT NULL) AS n, corr(CASE WHEN (CAST(ResultatFinal3eResoudre AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eResoudre END, CASE WHEN (CAST(ResultatFinal3eRaisonner AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eRaisonner END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'ResultatFinal3eResoudre' AS var_a, 'NbAbsencesMotivees3e' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(ResultatFinal3eResoudre AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eResoudre END IS NOT NULL AND CASE WHEN (CAST(NbAbsencesMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesMotivees3e END IS NOT NULL) AS n, corr(CASE WHEN (CAST(ResultatFinal3eResoudre AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eResoudre END, CASE WHEN (CAST(NbAbsencesMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesMotivees3e END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'NbAbsencesMotivees3e' AS var_a, 'ResultatFinal3eResoudre' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(ResultatFinal3eResoudre AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eResoudre END IS NOT NULL AND CASE WHEN (CAST(NbAbsencesMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesMotivees3e END IS NOT NULL) AS n, corr(CASE WHEN (CAST(ResultatFinal3eResoudre AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eResoudre END, CASE WHEN (CAST(NbAbsencesMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesMotivees3e END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'ResultatFinal3eResoudre' AS var_a, 'NbAbsencesNonMotivees3e' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(ResultatFinal3eResoudre AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eResoudre END IS NOT NULL AND CASE WHEN (CAST(NbAbsencesNonMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesNonMotivees3e END IS NOT NULL) AS n, corr(CASE WHEN (CAST(ResultatFinal3eResoudre AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eResoudre END, CASE WHEN (CAST(NbAbsencesNonMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesNonMotivees3e END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'NbAbsencesNonMotivees3e' AS var_a, 'ResultatFinal3eResoudre' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(ResultatFinal3eResoudre AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eResoudre END IS NOT NULL AND CASE WHEN (CAST(NbAbsencesNonMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesNonMotivees3e END IS NOT NULL) AS n, corr(CASE WHEN (CAST(ResultatFinal3eResoudre AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eResoudre END, CASE WHEN (CAST(NbAbsencesNonMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesNonMotivees3e END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'ResultatFinal3eResoudre' AS var_a, 'NbRetards3e' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(ResultatFinal3eResoudre AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eResoudre END IS NOT NULL AND CASE WHEN (CAST(NbRetards3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbRetards3e END IS NOT NULL) AS n, corr(CASE WHEN (CAST(ResultatFinal3eResoudre AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eResoudre END, CASE WHEN (CAST(NbRetards3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbRetards3e END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'NbRetards3e' AS var_a, 'ResultatFinal3eResoudre' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(ResultatFinal3eResoudre AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eResoudre END IS NOT NULL AND CASE WHEN (CAST(NbRetards3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbRetards3e END IS NOT NULL) AS n, corr(CASE WHEN (CAST(ResultatFinal3eResoudre AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eResoudre END, CASE WHEN (CAST(NbRetards3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbRetards3e END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'ResultatFinal3eResoudre' AS var_a, 'IndEchecEcritureExamen' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(ResultatFinal3eResoudre AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eResoudre END IS NOT NULL AND CASE WHEN (CAST(IndEchecEcritureExamen AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE IndEchecEcritureExamen END IS NOT NULL) AS n, corr(CASE WHEN (CAST(ResultatFinal3eResoudre AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eResoudre END, CASE WHEN (CAST(IndEchecEcritureExamen AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE IndEchecEcritureExamen END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'IndEchecEcritureExamen' AS var_a, 'ResultatFinal3eResoudre' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(ResultatFinal3eResoudre AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eResoudre END IS NOT NULL AND CASE WHEN (CAST(IndEchecEcritureExamen AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE IndEchecEcritureExamen END IS NOT NULL) AS n, corr(CASE WHEN (CAST(ResultatFinal3eResoudre AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eResoudre END, CASE WHEN (CAST(IndEchecEcritureExamen AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE IndEchecEcritureExamen END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'ResultatFinal3eRaisonner' AS var_a, 'NbAbsencesMotivees3e' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(ResultatFinal3eRaisonner AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eRaisonner END IS NOT NULL AND CASE WHEN (CAST(NbAbsencesMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesMotivees3e END IS NOT NULL) AS n, corr(CASE WHEN (CAST(ResultatFinal3eRaisonner AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eRaisonner END, CASE WHEN (CAST(NbAbsencesMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesMotivees3e END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'NbAbsencesMotivees3e' AS var_a, 'ResultatFinal3eRaisonner' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(ResultatFinal3eRaisonner AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eRaisonner END IS NOT NULL AND CASE WHEN (CAST(NbAbsencesMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesMotivees3e END IS NOT NULL) AS n, corr(CASE WHEN (CAST(ResultatFinal3eRaisonner AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eRaisonner END, CASE WHEN (CAST(NbAbsencesMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesMotivees3e END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'ResultatFinal3eRaisonner' AS var_a, 'NbAbsencesNonMotivees3e' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(ResultatFinal3eRaisonner AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eRaisonner END IS NOT NULL AND CASE WHEN (CAST(NbAbsencesNonMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesNonMotivees3e END IS NOT NULL) AS n, corr(CASE WHEN (CAST(ResultatFinal3eRaisonner AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eRaisonner END, CASE WHEN (CAST(NbAbsencesNonMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesNonMotivees3e END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'NbAbsencesNonMotivees3e' AS var_a, 'ResultatFinal3eRaisonner' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(ResultatFinal3eRaisonner AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eRaisonner END IS NOT NULL AND CASE WHEN (CAST(NbAbsencesNonMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesNonMotivees3e END IS NOT NULL) AS n, corr(CASE WHEN (CAST(ResultatFinal3eRaisonner AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eRaisonner END, CASE WHEN (CAST(NbAbsencesNonMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesNonMotivees3e END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'ResultatFinal3eRaisonner' AS var_a, 'NbRetards3e' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(ResultatFinal3eRaisonner AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eRaisonner END IS NOT NULL AND CASE WHEN (CAST(NbRetards3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbRetards3e END IS NOT NULL) AS n, corr(CASE WHEN (CAST(ResultatFinal3eRaisonner AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eRaisonner END, CASE WHEN (CAST(NbRetards3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbRetards3e END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'NbRetards3e' AS var_a, 'ResultatFinal3eRaisonner' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(ResultatFinal3eRaisonner AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eRaisonner END IS NOT NULL AND CASE WHEN (CAST(NbRetards3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbRetards3e END IS NOT NULL) AS n, corr(CASE WHEN (CAST(ResultatFinal3eRaisonner AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eRaisonner END, CASE WHEN (CAST(NbRetards3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbRetards3e END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'ResultatFinal3eRaisonner' AS var_a, 'IndEchecEcritureExamen' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(ResultatFinal3eRaisonner AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eRaisonner END IS NOT NULL AND CASE WHEN (CAST(IndEchecEcritureExamen AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE IndEchecEcritureExamen END IS NOT NULL) AS n, corr(CASE WHEN (CAST(ResultatFinal3eRaisonner AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eRaisonner END, CASE WHEN (CAST(IndEchecEcritureExamen AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE IndEchecEcritureExamen END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'IndEchecEcritureExamen' AS var_a, 'ResultatFinal3eRaisonner' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(ResultatFinal3eRaisonner AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eRaisonner END IS NOT NULL AND CASE WHEN (CAST(IndEchecEcritureExamen AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE IndEchecEcritureExamen END IS NOT NULL) AS n, corr(CASE WHEN (CAST(ResultatFinal3eRaisonner AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eRaisonner END, CASE WHEN (CAST(IndEchecEcritureExamen AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE IndEchecEcritureExamen END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'NbAbsencesMotivees3e' AS var_a, 'NbAbsencesNonMotivees3e' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(NbAbsencesMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesMotivees3e END IS NOT NULL AND CASE WHEN (CAST(NbAbsencesNonMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesNonMotivees3e END IS NOT NULL) AS n, corr(CASE WHEN (CAST(NbAbsencesMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesMotivees3e END, CASE WHEN (CAST(NbAbsencesNonMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesNonMotivees3e END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'NbAbsencesNonMotivees3e' AS var_a, 'NbAbsencesMotivees3e' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(NbAbsencesMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesMotivees3e END IS NOT NULL AND CASE WHEN (CAST(NbAbsencesNonMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesNonMotivees3e END IS NOT NULL) AS n, corr(CASE WHEN (CAST(NbAbsencesMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesMotivees3e END, CASE WHEN (CAST(NbAbsencesNonMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesNonMotivees3e END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'NbAbsencesMotivees3e' AS var_a, 'NbRetards3e' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(NbAbsencesMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesMotivees3e END IS NOT NULL AND CASE WHEN (CAST(NbRetards3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbRetards3e END IS NOT NULL) AS n, corr(CASE WHEN (CAST(NbAbsencesMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesMotivees3e END, CASE WHEN (CAST(NbRetards3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbRetards3e END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'NbRetards3e' AS var_a, 'NbAbsencesMotivees3e' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(NbAbsencesMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesMotivees3e END IS NOT NULL AND CASE WHEN (CAST(NbRetards3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbRetards3e END IS NOT NULL) AS n, corr(CASE WHEN (CAST(NbAbsencesMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesMotivees3e END, CASE WHEN (CAST(NbRetards3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbRetards3e END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'NbAbsencesMotivees3e' AS var_a, 'IndEchecEcritureExamen' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(NbAbsencesMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesMotivees3e END IS NOT NULL AND CASE WHEN (CAST(IndEchecEcritureExamen AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE IndEchecEcritureExamen END IS NOT NULL) AS n, corr(CASE WHEN (CAST(NbAbsencesMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesMotivees3e END, CASE WHEN (CAST(IndEchecEcritureExamen AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE IndEchecEcritureExamen END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'IndEchecEcritureExamen' AS var_a, 'NbAbsencesMotivees3e' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(NbAbsencesMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesMotivees3e END IS NOT NULL AND CASE WHEN (CAST(IndEchecEcritureExamen AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE IndEchecEcritureExamen END IS NOT NULL) AS n, corr(CASE WHEN (CAST(NbAbsencesMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesMotivees3e END, CASE WHEN (CAST(IndEchecEcritureExamen AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE IndEchecEcritureExamen END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'NbAbsencesNonMotivees3e' AS var_a, 'NbRetards3e' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(NbAbsencesNonMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesNonMotivees3e END IS NOT NULL AND CASE WHEN (CAST(NbRetards3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbRetards3e END IS NOT NULL) AS n, corr(CASE WHEN (CAST(NbAbsencesNonMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesNonMotivees3e END, CASE WHEN (CAST(NbRetards3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbRetards3e END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'NbRetards3e' AS var_a, 'NbAbsencesNonMotivees3e' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(NbAbsencesNonMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesNonMotivees3e END IS NOT NULL AND CASE WHEN (CAST(NbRetards3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbRetards3e END IS NOT NULL) AS n, corr(CASE WHEN (CAST(NbAbsencesNonMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesNonMotivees3e END, CASE WHEN (CAST(NbRetards3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbRetards3e END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'NbAbsencesNonMotivees3e' AS var_a, 'IndEchecEcritureExamen' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(NbAbsencesNonMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesNonMotivees3e END IS NOT NULL AND CASE WHEN (CAST(IndEchecEcritureExamen AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE IndEchecEcritureExamen END IS NOT NULL) AS n, corr(CASE WHEN (CAST(NbAbsencesNonMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesNonMotivees3e END, CASE WHEN (CAST(IndEchecEcritureExamen AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE IndEchecEcritureExamen END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'IndEchecEcritureExamen' AS var_a, 'NbAbsencesNonMotivees3e' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(NbAbsencesNonMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesNonMotivees3e END IS NOT NULL AND CASE WHEN (CAST(IndEchecEcritureExamen AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE IndEchecEcritureExamen END IS NOT NULL) AS n, corr(CASE WHEN (CAST(NbAbsencesNonMotivees3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesNonMotivees3e END, CASE WHEN (CAST(IndEchecEcritureExamen AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE IndEchecEcritureExamen END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'NbRetards3e' AS var_a, 'IndEchecEcritureExamen' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(NbRetards3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbRetards3e END IS NOT NULL AND CASE WHEN (CAST(IndEchecEcritureExamen AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE IndEchecEcritureExamen END IS NOT NULL) AS n, corr(CASE WHEN (CAST(NbRetards3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbRetards3e END, CASE WHEN (CAST(IndEchecEcritureExamen AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE IndEchecEcritureExamen END) AS r FROM d GROUP BY AnneePrediction
UNION ALL
SELECT AnneePrediction, 'IndEchecEcritureExamen' AS var_a, 'NbRetards3e' AS var_b, count(*) FILTER (WHERE CASE WHEN (CAST(NbRetards3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbRetards3e END IS NOT NULL AND CASE WHEN (CAST(IndEchecEcritureExamen AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE IndEchecEcritureExamen END IS NOT NULL) AS n, corr(CASE WHEN (CAST(NbRetards3e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbRetards3e END, CASE WHEN (CAST(IndEchecEcritureExamen AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE IndEchecEcritureExamen END) AS r FROM d GROUP BY AnneePrediction
) u
