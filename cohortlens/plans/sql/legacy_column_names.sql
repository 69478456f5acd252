-- Grade 4 rows with the legacy names of the results table.
SELECT IdClient,
       AnneePrediction,
       Precision,
       Organisme AS ORG,
       Fiche AS FICHE,
       Annee AS ANNEE,
       Ecole AS COD_ECOLE,
       Sexe AS COD_SEXE_ELEVE,
       GroupeRepere AS COD_GROUPE_REPERE,
       Age30Septembre AS AGE_30_SEPTEMBRE,
       IndFrancophone AS IND_FRANCOPHONE,
       IndEHDAA AS IND_AVEC_EHDAA,
       IndPlanIntervention AS IND_PLAN_INTERVENTION_EHDAA,
       ResultatFinal3eCommuniquer,
       ResultatFinal3eLire,
       ResultatFinal3eEcrire,
       ResultatFinal3eResoudre,
       ResultatFinal3eRaisonner,
       NbAbsencesMotivees3e,
       NbAbsencesNonMotivees3e,
       NbRetards3e,
       IndEchecEcritureExamen AS IND_ECHEC_ECRITURE_EX_4E_ANNEE,
       RESULTAT_ECRITURE_ETAPE_1_4E_ANNEE,
       RESULTAT_ECRITURE_ETAPE_2_4E_ANNEE,
       RESULTAT_LIRE_ETAPE_1_4E_ANNEE,
       RESULTAT_LIRE_ETAPE_2_4E_ANNEE,
       RESULTAT_COMMUNIQUER_ETAPE_1_4E_ANNEE,
       RESULTAT_COMMUNIQUER_ETAPE_2_4E_ANNEE,
       RESULTAT_RAISONNER_ETAPE_1_4E_ANNEE,
       RESULTAT_RAISONNER_ETAPE_2_4E_ANNEE,
       RESULTAT_RESOUDRE_ETAPE_1_4E_ANNEE,
       RESULTAT_RESOUDRE_ETAPE_2_4E_ANNEE,
       NotePassageExamenEcriture AS NotePassageExamenEcriture4e,
       ResultatExamen,
       TypeDataset,
       Prediction,
       PredictionProbabilite,
       IndEchecEcritureExamenOriginal
FROM pupils_g4
