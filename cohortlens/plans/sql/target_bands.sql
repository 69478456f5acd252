-- Target-band flags of the threshold chart at every grid index.
SELECT Organisme, AnneePrediction, Precision, i,
       coalesce(predicted_to_actual BETWEEN 1 AND 1.5, false) AS ratio_ok,
       coalesce(fnr BETWEEN 0.05 AND 0.3, false) AS fnr_ok,
       coalesce(predicted_rate BETWEEN 0.05 AND 0.3, false) AS predicted_rate_ok,
       coalesce(fpr BETWEEN 0.05 AND 0.3, false) AS fpr_ok,
       coalesce(balanced_accuracy >= 0.7, false) AS balanced_accuracy_ok,
       coalesce(mcc >= 0.3, false) AS mcc_ok
FROM {{threshold_sweep}} s
