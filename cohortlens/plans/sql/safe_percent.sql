-- Predicted failures as a percent of real failures per cohort at 0.5.
SELECT Organisme, AnneePrediction, Precision, tp + fn AS actual, tp + fp AS predicted,
       CASE WHEN tp + fn > 0 THEN (tp + fp) * 100.0 / (tp + fn) ELSE 0.0 END AS percent
FROM {{confusion_matrix}} c
