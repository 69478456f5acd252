-- Plan cohorts eligible for training in normal and imputation runs.
WITH r AS (
  SELECT *, NOT coalesce(TP_est_fait = '1', false) AS tp_pending,
         coalesce(IN_est_fait = '0', false)
           OR (coalesce(IN_est_fait = '1', false) AND NOT coalesce(IN_code_sortie = 'Complete', false)) AS skip
  FROM run_plan),
g AS (SELECT sujet, no_organisme, prediction_pour_annee, prediction_numero,
             bool_or(tp_pending AND NOT skip) AS eligible_normal, bool_or(tp_pending) AS eligible_imputation
      FROM r GROUP BY sujet, no_organisme, prediction_pour_annee, prediction_numero)
SELECT * FROM g WHERE eligible_normal OR eligible_imputation
