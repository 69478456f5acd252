-- Cohorts per subject, year and ingestion and training state, on distinct plan rows.
WITH d AS (SELECT DISTINCT * FROM run_plan),
s AS (SELECT sujet, prediction_pour_annee, no_organisme, prediction_numero,
             CASE WHEN coalesce(IN_est_fait = '1', false) AND coalesce(IN_code_sortie = 'Complete', false) THEN 'done'
                  WHEN coalesce(IN_est_fait = '1', false) THEN 'failed' ELSE 'pending' END AS in_state,
             CASE WHEN coalesce(TP_est_fait = '1', false) AND coalesce(TP_code_sortie = 'Complete', false) THEN 'done'
                  WHEN coalesce(TP_est_fait = '1', false) THEN 'failed' ELSE 'pending' END AS tp_state
      FROM d)
SELECT sujet, prediction_pour_annee, in_state, tp_state,
       count(DISTINCT (no_organisme, prediction_numero)) AS n
FROM s GROUP BY sujet, prediction_pour_annee, in_state, tp_state
