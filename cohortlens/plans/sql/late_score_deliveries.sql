-- Deliveries, late deliveries and missing receipts per method and UTC scoring day.
WITH d AS (SELECT DISTINCT score_id, methode, CAST(scored_at AS TIMESTAMP) AS s, CAST(received_at AS TIMESTAMP) AS r
           FROM model_scores)
SELECT methode, CAST(s AS DATE) AS day, count(*) AS n_deliveries,
       count(*) FILTER (WHERE r - s > INTERVAL 24 HOUR) AS n_late,
       count(*) FILTER (WHERE r IS NULL) AS n_no_receipt
FROM d GROUP BY methode, CAST(s AS DATE)
