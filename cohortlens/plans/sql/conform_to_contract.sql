-- Grade 6 rows in the 173 contract columns and their order.
SELECT IdClient,
       AnneePrediction,
       Precision,
       Organisme,
       Fiche,
       Annee,
       Sexe,
       GroupeRepere,
       Age30Septembre,
       IndFrancophone,
       IndDoubleurAnneePrecedente,
       IndDoubleurAnneeCourante,
       NbAnneesRedoublees,
       IndRedoublement,
       RepondantPere,
       RepondantMere,
       RepondantTuteur,
       InterdictionPere,
       InterdictionMere,
       InterdictionTuteur,
       DecesPere,
       DecesMere,
       ScolaritePere,
       ScolariteMere,
       LieuNaissance,
       CategorieLinguistique,
       StatutGeneration,
       Ecole,
       ResEtape1Ecrire,
       ResEtape2Ecrire,
       ResEtape1Lire,
       ResEtape2Lire,
       ResEtape1Communiquer,
       ResEtape2Communiquer,
       ResEtape1Raisonner,
       ResEtape2Raisonner,
       ResEtape1Resoudre,
       ResEtape2Resoudre,
       ResEtape1CommuniquerLangueSeconde,
       ResEtape2CommuniquerLangueSeconde,
       ResEtape1LireLangueSeconde,
       ResEtape2LireLangueSeconde,
       ResEtape1EcrireLangueSeconde,
       ResEtape2EcrireLangueSeconde,
       NbAbsencesMotiveesEtape1,
       NbAbsencesNonMotiveesEtape1,
       NbRetardsEtape1,
       NbAbsencesMotiveesEtape2,
       NbAbsencesNonMotiveesEtape2,
       NbRetardsEtape2,
       IndPlanIntervention,
       IndEHDAA,
       IndMesureAide,
       IMSERangDecile,
       NbEcolesFrequentees,
       ResFinal5eCommuniquer,
       ResFinal5eLire,
       ResFinal5eEcrire,
       ResFinal5eResoudre,
       ResFinal5eRaisonner,
       ResFinal5eCommuniquerLangueSeconde,
       ResFinal5eLireLangueSeconde,
       ResFinal5eEcrireLangueSeconde,
       Res5eEtape1Ecrire,
       Res5eEtape2Ecrire,
       Res5eEtape3Ecrire,
       Res5eEtape1Lire,
       Res5eEtape2Lire,
       Res5eEtape3Lire,
       Res5eEtape1Communiquer,
       Res5eEtape2Communiquer,
       Res5eEtape3Communiquer,
       Res5eEtape1Raisonner,
       Res5eEtape2Raisonner,
       Res5eEtape3Raisonner,
       Res5eEtape1Resoudre,
       Res5eEtape2Resoudre,
       Res5eEtape3Resoudre,
       Res5eEtape1CommuniquerLangueSeconde,
       Res5eEtape2CommuniquerLangueSeconde,
       Res5eEtape3CommuniquerLangueSeconde,
       Res5eEtape1LireLangueSeconde,
       Res5eEtape2LireLangueSeconde,
       Res5eEtape3LireLangueSeconde,
       Res5eEtape1EcrireLangueSeconde,
       Res5eEtape2EcrireLangueSeconde,
       Res5eEtape3EcrireLangueSeconde,
       NbAbsencesMotivees5eEtape1,
       NbAbsencesNonMotivees5eEtape1,
       NbRetards5eEtape1,
       NbAbsencesMotivees5eEtape2,
       NbAbsencesNonMotivees5eEtape2,
       NbRetards5eEtape2,
       NbAbsencesMotivees5eEtape3,
       NbAbsencesNonMotivees5eEtape3,
       NbRetards5eEtape3,
       IndPlanIntervention5e,
       IndEHDAA5e,
       IndMesureAide5e,
       IMSERangDecile5e,
       NbEcolesFrequentees5e,
       ResFinal4eCommuniquer,
       ResFinal4eLire,
       ResFinal4eEcrire,
       ResFinal4eResoudre,
       ResFinal4eRaisonner,
       ResFinal4eCommuniquerLangueSeconde,
       ResFinal4eLireLangueSeconde,
       ResFinal4eEcrireLangueSeconde,
       Res4eEtape1Ecrire,
       Res4eEtape2Ecrire,
       Res4eEtape3Ecrire,
       Res4eEtape1Lire,
       Res4eEtape2Lire,
       Res4eEtape3Lire,
       Res4eEtape1Communiquer,
       Res4eEtape2Communiquer,
       Res4eEtape3Communiquer,
       Res4eEtape1Raisonner,
       Res4eEtape2Raisonner,
       Res4eEtape3Raisonner,
       Res4eEtape1Resoudre,
       Res4eEtape2Resoudre,
       Res4eEtape3Resoudre,
       Res4eEtape1CommuniquerLangueSeconde,
       Res4eEtape2CommuniquerLangueSeconde,
       Res4eEtape3CommuniquerLangueSeconde,
       Res4eEtape1LireLangueSeconde,
       Res4eEtape2LireLangueSeconde,
       Res4eEtape3LireLangueSeconde,
       Res4eEtape1EcrireLangueSeconde,
       Res4eEtape2EcrireLangueSeconde,
       Res4eEtape3EcrireLangueSeconde,
       NbAbsencesMotivees4eEtape1,
       NbAbsencesNonMotivees4eEtape1,
       NbRetards4eEtape1,
       NbAbsencesMotivees4eEtape2,
       NbAbsencesNonMotivees4eEtape2,
       NbRetards4eEtape2,
       NbAbsencesMotivees4eEtape3,
       NbAbsencesNonMotivees4eEtape3,
       NbRetards4eEtape3,
       IndPlanIntervention4e,
       IndEHDAA4e,
       IndMesureAide4e,
       ResExamen4e,
       ResFinal3eCommuniquer,
       ResFinal3eLire,
       ResFinal3eEcrire,
       ResFinal3eResoudre,
       ResFinal3eRaisonner,
       ResFinal3eCommuniquerLangueSeconde,
       ResFinal3eLireLangueSeconde,
       ResFinal3eEcrireLangueSeconde,
       NbAbsencesMotivees3eEtape1,
       NbAbsencesNonMotivees3eEtape1,
       NbRetards3eEtape1,
       NbAbsencesMotivees3eEtape2,
       NbAbsencesNonMotivees3eEtape2,
       NbRetards3eEtape2,
       NbAbsencesMotivees3eEtape3,
       NbAbsencesNonMotivees3eEtape3,
       NbRetards3eEtape3,
       IndPlanIntervention3e,
       IndEHDAA3e,
       IndMesureAide3e,
       NotePassageExamenEcriture,
       ResExamen,
       IndEchecEcritureExamen,
       ModelePredictif,
       TypeDataset,
       Prediction,
       PredictionProbabilite
FROM pupils_g6
