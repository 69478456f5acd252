-- Risk zone of every grade 4 row, with unbanded rows put in zone 1.
SELECT Fiche, Organisme, AnneePrediction, Precision, label, mark, zone_filled AS zone,
       CAST(order_filled AS INTEGER) AS zone_order
FROM {{parts/grade4_zoned_rows}} z
