-- Label part: the nine key columns and the label of every row.
SELECT IdClient, AnneePrediction, Precision, Organisme, Fiche, Annee, Ecole, Sexe, GroupeRepere, IndEchecEcritureExamen FROM pupils_g4
