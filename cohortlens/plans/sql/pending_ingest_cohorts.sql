-- Plan cohorts with no row whose ingestion flag is exactly '1'.
SELECT sujet, no_organisme, prediction_pour_annee, prediction_numero
FROM run_plan GROUP BY sujet, no_organisme, prediction_pour_annee, prediction_numero
HAVING NOT bool_or(coalesce(IN_est_fait = '1', false))
