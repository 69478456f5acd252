-- Grade 6 scored rows in the 173 contract columns, NaN as null.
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
       CASE WHEN (CAST(ResEtape1Ecrire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResEtape1Ecrire END AS ResEtape1Ecrire,
       CASE WHEN (CAST(ResEtape2Ecrire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResEtape2Ecrire END AS ResEtape2Ecrire,
       CASE WHEN (CAST(ResEtape1Lire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResEtape1Lire END AS ResEtape1Lire,
       CASE WHEN (CAST(ResEtape2Lire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResEtape2Lire END AS ResEtape2Lire,
       CASE WHEN (CAST(ResEtape1Communiquer AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResEtape1Communiquer END AS ResEtape1Communiquer,
       CASE WHEN (CAST(ResEtape2Communiquer AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResEtape2Communiquer END AS ResEtape2Communiquer,
       CASE WHEN (CAST(ResEtape1Raisonner AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResEtape1Raisonner END AS ResEtape1Raisonner,
       CASE WHEN (CAST(ResEtape2Raisonner AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResEtape2Raisonner END AS ResEtape2Raisonner,
       CASE WHEN (CAST(ResEtape1Resoudre AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResEtape1Resoudre END AS ResEtape1Resoudre,
       CASE WHEN (CAST(ResEtape2Resoudre AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResEtape2Resoudre END AS ResEtape2Resoudre,
       CASE WHEN (CAST(ResEtape1CommuniquerLangueSeconde AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResEtape1CommuniquerLangueSeconde END AS ResEtape1CommuniquerLangueSeconde,
       CASE WHEN (CAST(ResEtape2CommuniquerLangueSeconde AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResEtape2CommuniquerLangueSeconde END AS ResEtape2CommuniquerLangueSeconde,
       CASE WHEN (CAST(ResEtape1LireLangueSeconde AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResEtape1LireLangueSeconde END AS ResEtape1LireLangueSeconde,
       CASE WHEN (CAST(ResEtape2LireLangueSeconde AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResEtape2LireLangueSeconde END AS ResEtape2LireLangueSeconde,
       CASE WHEN (CAST(ResEtape1EcrireLangueSeconde AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResEtape1EcrireLangueSeconde END AS ResEtape1EcrireLangueSeconde,
       CASE WHEN (CAST(ResEtape2EcrireLangueSeconde AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResEtape2EcrireLangueSeconde END AS ResEtape2EcrireLangueSeconde,
       CASE WHEN (CAST(NbAbsencesMotiveesEtape1 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesMotiveesEtape1 END AS NbAbsencesMotiveesEtape1,
       CASE WHEN (CAST(NbAbsencesNonMotiveesEtape1 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesNonMotiveesEtape1 END AS NbAbsencesNonMotiveesEtape1,
       CASE WHEN (CAST(NbRetardsEtape1 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbRetardsEtape1 END AS NbRetardsEtape1,
       CASE WHEN (CAST(NbAbsencesMotiveesEtape2 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesMotiveesEtape2 END AS NbAbsencesMotiveesEtape2,
       CASE WHEN (CAST(NbAbsencesNonMotiveesEtape2 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesNonMotiveesEtape2 END AS NbAbsencesNonMotiveesEtape2,
       CASE WHEN (CAST(NbRetardsEtape2 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbRetardsEtape2 END AS NbRetardsEtape2,
       IndPlanIntervention,
       IndEHDAA,
       IndMesureAide,
       CASE WHEN (CAST(IMSERangDecile AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE IMSERangDecile END AS IMSERangDecile,
       CASE WHEN (CAST(NbEcolesFrequentees AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbEcolesFrequentees END AS NbEcolesFrequentees,
       CASE WHEN (CAST(ResFinal5eCommuniquer AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResFinal5eCommuniquer END AS ResFinal5eCommuniquer,
       CASE WHEN (CAST(ResFinal5eLire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResFinal5eLire END AS ResFinal5eLire,
       CASE WHEN (CAST(ResFinal5eEcrire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResFinal5eEcrire END AS ResFinal5eEcrire,
       CASE WHEN (CAST(ResFinal5eResoudre AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResFinal5eResoudre END AS ResFinal5eResoudre,
       CASE WHEN (CAST(ResFinal5eRaisonner AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResFinal5eRaisonner END AS ResFinal5eRaisonner,
       CASE WHEN (CAST(ResFinal5eCommuniquerLangueSeconde AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResFinal5eCommuniquerLangueSeconde END AS ResFinal5eCommuniquerLangueSeconde,
       CASE WHEN (CAST(ResFinal5eLireLangueSeconde AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResFinal5eLireLangueSeconde END AS ResFinal5eLireLangueSeconde,
       CASE WHEN (CAST(ResFinal5eEcrireLangueSeconde AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResFinal5eEcrireLangueSeconde END AS ResFinal5eEcrireLangueSeconde,
       CASE WHEN (CAST(Res5eEtape1Ecrire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Res5eEtape1Ecrire END AS Res5eEtape1Ecrire,
       CASE WHEN (CAST(Res5eEtape2Ecrire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Res5eEtape2Ecrire END AS Res5eEtape2Ecrire,
       CASE WHEN (CAST(Res5eEtape3Ecrire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Res5eEtape3Ecrire END AS Res5eEtape3Ecrire,
       CASE WHEN (CAST(Res5eEtape1Lire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Res5eEtape1Lire END AS Res5eEtape1Lire,
       CASE WHEN (CAST(Res5eEtape2Lire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Res5eEtape2Lire END AS Res5eEtape2Lire,
       CASE WHEN (CAST(Res5eEtape3Lire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Res5eEtape3Lire END AS Res5eEtape3Lire,
       CASE WHEN (CAST(Res5eEtape1Communiquer AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Res5eEtape1Communiquer END AS Res5eEtape1Communiquer,
       CASE WHEN (CAST(Res5eEtape2Communiquer AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Res5eEtape2Communiquer END AS Res5eEtape2Communiquer,
       CASE WHEN (CAST(Res5eEtape3Communiquer AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Res5eEtape3Communiquer END AS Res5eEtape3Communiquer,
       CASE WHEN (CAST(Res5eEtape1Raisonner AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Res5eEtape1Raisonner END AS Res5eEtape1Raisonner,
       CASE WHEN (CAST(Res5eEtape2Raisonner AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Res5eEtape2Raisonner END AS Res5eEtape2Raisonner,
       CASE WHEN (CAST(Res5eEtape3Raisonner AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Res5eEtape3Raisonner END AS Res5eEtape3Raisonner,
       CASE WHEN (CAST(Res5eEtape1Resoudre AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Res5eEtape1Resoudre END AS Res5eEtape1Resoudre,
       CASE WHEN (CAST(Res5eEtape2Resoudre AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Res5eEtape2Resoudre END AS Res5eEtape2Resoudre,
       CASE WHEN (CAST(Res5eEtape3Resoudre AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Res5eEtape3Resoudre END AS Res5eEtape3Resoudre,
       CASE WHEN (CAST(Res5eEtape1CommuniquerLangueSeconde AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Res5eEtape1CommuniquerLangueSeconde END AS Res5eEtape1CommuniquerLangueSeconde,
       CASE WHEN (CAST(Res5eEtape2CommuniquerLangueSeconde AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Res5eEtape2CommuniquerLangueSeconde END AS Res5eEtape2CommuniquerLangueSeconde,
       CASE WHEN (CAST(Res5eEtape3CommuniquerLangueSeconde AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Res5eEtape3CommuniquerLangueSeconde END AS Res5eEtape3CommuniquerLangueSeconde,
       CASE WHEN (CAST(Res5eEtape1LireLangueSeconde AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Res5eEtape1LireLangueSeconde END AS Res5eEtape1LireLangueSeconde,
       CASE WHEN (CAST(Res5eEtape2LireLangueSeconde AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Res5eEtape2LireLangueSeconde END AS Res5eEtape2LireLangueSeconde,
       CASE WHEN (CAST(Res5eEtape3LireLangueSeconde AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Res5eEtape3LireLangueSeconde END AS Res5eEtape3LireLangueSeconde,
       CASE WHEN (CAST(Res5eEtape1EcrireLangueSeconde AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Res5eEtape1EcrireLangueSeconde END AS Res5eEtape1EcrireLangueSeconde,
       CASE WHEN (CAST(Res5eEtape2EcrireLangueSeconde AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Res5eEtape2EcrireLangueSeconde END AS Res5eEtape2EcrireLangueSeconde,
       CASE WHEN (CAST(Res5eEtape3EcrireLangueSeconde AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Res5eEtape3EcrireLangueSeconde END AS Res5eEtape3EcrireLangueSeconde,
       CASE WHEN (CAST(NbAbsencesMotivees5eEtape1 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesMotivees5eEtape1 END AS NbAbsencesMotivees5eEtape1,
       CASE WHEN (CAST(NbAbsencesNonMotivees5eEtape1 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesNonMotivees5eEtape1 END AS NbAbsencesNonMotivees5eEtape1,
       CASE WHEN (CAST(NbRetards5eEtape1 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbRetards5eEtape1 END AS NbRetards5eEtape1,
       CASE WHEN (CAST(NbAbsencesMotivees5eEtape2 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesMotivees5eEtape2 END AS NbAbsencesMotivees5eEtape2,
       CASE WHEN (CAST(NbAbsencesNonMotivees5eEtape2 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesNonMotivees5eEtape2 END AS NbAbsencesNonMotivees5eEtape2,
       CASE WHEN (CAST(NbRetards5eEtape2 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbRetards5eEtape2 END AS NbRetards5eEtape2,
       CASE WHEN (CAST(NbAbsencesMotivees5eEtape3 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesMotivees5eEtape3 END AS NbAbsencesMotivees5eEtape3,
       CASE WHEN (CAST(NbAbsencesNonMotivees5eEtape3 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesNonMotivees5eEtape3 END AS NbAbsencesNonMotivees5eEtape3,
       CASE WHEN (CAST(NbRetards5eEtape3 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbRetards5eEtape3 END AS NbRetards5eEtape3,
       IndPlanIntervention5e,
       IndEHDAA5e,
       IndMesureAide5e,
       CASE WHEN (CAST(IMSERangDecile5e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE IMSERangDecile5e END AS IMSERangDecile5e,
       CASE WHEN (CAST(NbEcolesFrequentees5e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbEcolesFrequentees5e END AS NbEcolesFrequentees5e,
       CASE WHEN (CAST(ResFinal4eCommuniquer AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResFinal4eCommuniquer END AS ResFinal4eCommuniquer,
       CASE WHEN (CAST(ResFinal4eLire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResFinal4eLire END AS ResFinal4eLire,
       CASE WHEN (CAST(ResFinal4eEcrire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResFinal4eEcrire END AS ResFinal4eEcrire,
       CASE WHEN (CAST(ResFinal4eResoudre AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResFinal4eResoudre END AS ResFinal4eResoudre,
       CASE WHEN (CAST(ResFinal4eRaisonner AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResFinal4eRaisonner END AS ResFinal4eRaisonner,
       CASE WHEN (CAST(ResFinal4eCommuniquerLangueSeconde AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResFinal4eCommuniquerLangueSeconde END AS ResFinal4eCommuniquerLangueSeconde,
       CASE WHEN (CAST(ResFinal4eLireLangueSeconde AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResFinal4eLireLangueSeconde END AS ResFinal4eLireLangueSeconde,
       CASE WHEN (CAST(ResFinal4eEcrireLangueSeconde AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResFinal4eEcrireLangueSeconde END AS ResFinal4eEcrireLangueSeconde,
       CASE WHEN (CAST(Res4eEtape1Ecrire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Res4eEtape1Ecrire END AS Res4eEtape1Ecrire,
       CASE WHEN (CAST(Res4eEtape2Ecrire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Res4eEtape2Ecrire END AS Res4eEtape2Ecrire,
       CASE WHEN (CAST(Res4eEtape3Ecrire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Res4eEtape3Ecrire END AS Res4eEtape3Ecrire,
       CASE WHEN (CAST(Res4eEtape1Lire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Res4eEtape1Lire END AS Res4eEtape1Lire,
       CASE WHEN (CAST(Res4eEtape2Lire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Res4eEtape2Lire END AS Res4eEtape2Lire,
       CASE WHEN (CAST(Res4eEtape3Lire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Res4eEtape3Lire END AS Res4eEtape3Lire,
       CASE WHEN (CAST(Res4eEtape1Communiquer AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Res4eEtape1Communiquer END AS Res4eEtape1Communiquer,
       CASE WHEN (CAST(Res4eEtape2Communiquer AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Res4eEtape2Communiquer END AS Res4eEtape2Communiquer,
       CASE WHEN (CAST(Res4eEtape3Communiquer AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Res4eEtape3Communiquer END AS Res4eEtape3Communiquer,
       CASE WHEN (CAST(Res4eEtape1Raisonner AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Res4eEtape1Raisonner END AS Res4eEtape1Raisonner,
       CASE WHEN (CAST(Res4eEtape2Raisonner AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Res4eEtape2Raisonner END AS Res4eEtape2Raisonner,
       CASE WHEN (CAST(Res4eEtape3Raisonner AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Res4eEtape3Raisonner END AS Res4eEtape3Raisonner,
       CASE WHEN (CAST(Res4eEtape1Resoudre AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Res4eEtape1Resoudre END AS Res4eEtape1Resoudre,
       CASE WHEN (CAST(Res4eEtape2Resoudre AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Res4eEtape2Resoudre END AS Res4eEtape2Resoudre,
       CASE WHEN (CAST(Res4eEtape3Resoudre AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Res4eEtape3Resoudre END AS Res4eEtape3Resoudre,
       CASE WHEN (CAST(Res4eEtape1CommuniquerLangueSeconde AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Res4eEtape1CommuniquerLangueSeconde END AS Res4eEtape1CommuniquerLangueSeconde,
       CASE WHEN (CAST(Res4eEtape2CommuniquerLangueSeconde AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Res4eEtape2CommuniquerLangueSeconde END AS Res4eEtape2CommuniquerLangueSeconde,
       CASE WHEN (CAST(Res4eEtape3CommuniquerLangueSeconde AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Res4eEtape3CommuniquerLangueSeconde END AS Res4eEtape3CommuniquerLangueSeconde,
       CASE WHEN (CAST(Res4eEtape1LireLangueSeconde AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Res4eEtape1LireLangueSeconde END AS Res4eEtape1LireLangueSeconde,
       CASE WHEN (CAST(Res4eEtape2LireLangueSeconde AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Res4eEtape2LireLangueSeconde END AS Res4eEtape2LireLangueSeconde,
       CASE WHEN (CAST(Res4eEtape3LireLangueSeconde AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Res4eEtape3LireLangueSeconde END AS Res4eEtape3LireLangueSeconde,
       CASE WHEN (CAST(Res4eEtape1EcrireLangueSeconde AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Res4eEtape1EcrireLangueSeconde END AS Res4eEtape1EcrireLangueSeconde,
       CASE WHEN (CAST(Res4eEtape2EcrireLangueSeconde AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Res4eEtape2EcrireLangueSeconde END AS Res4eEtape2EcrireLangueSeconde,
       CASE WHEN (CAST(Res4eEtape3EcrireLangueSeconde AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Res4eEtape3EcrireLangueSeconde END AS Res4eEtape3EcrireLangueSeconde,
       CASE WHEN (CAST(NbAbsencesMotivees4eEtape1 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesMotivees4eEtape1 END AS NbAbsencesMotivees4eEtape1,
       CASE WHEN (CAST(NbAbsencesNonMotivees4eEtape1 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesNonMotivees4eEtape1 END AS NbAbsencesNonMotivees4eEtape1,
       CASE WHEN (CAST(NbRetards4eEtape1 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbRetards4eEtape1 END AS NbRetards4eEtape1,
       CASE WHEN (CAST(NbAbsencesMotivees4eEtape2 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesMotivees4eEtape2 END AS NbAbsencesMotivees4eEtape2,
       CASE WHEN (CAST(NbAbsencesNonMotivees4eEtape2 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesNonMotivees4eEtape2 END AS NbAbsencesNonMotivees4eEtape2,
       CASE WHEN (CAST(NbRetards4eEtape2 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbRetards4eEtape2 END AS NbRetards4eEtape2,
       CASE WHEN (CAST(NbAbsencesMotivees4eEtape3 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesMotivees4eEtape3 END AS NbAbsencesMotivees4eEtape3,
       CASE WHEN (CAST(NbAbsencesNonMotivees4eEtape3 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesNonMotivees4eEtape3 END AS NbAbsencesNonMotivees4eEtape3,
       CASE WHEN (CAST(NbRetards4eEtape3 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbRetards4eEtape3 END AS NbRetards4eEtape3,
       IndPlanIntervention4e,
       IndEHDAA4e,
       IndMesureAide4e,
       CASE WHEN (CAST(ResExamen4e AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResExamen4e END AS ResExamen4e,
       CASE WHEN (CAST(ResFinal3eCommuniquer AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResFinal3eCommuniquer END AS ResFinal3eCommuniquer,
       CASE WHEN (CAST(ResFinal3eLire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResFinal3eLire END AS ResFinal3eLire,
       CASE WHEN (CAST(ResFinal3eEcrire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResFinal3eEcrire END AS ResFinal3eEcrire,
       CASE WHEN (CAST(ResFinal3eResoudre AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResFinal3eResoudre END AS ResFinal3eResoudre,
       CASE WHEN (CAST(ResFinal3eRaisonner AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResFinal3eRaisonner END AS ResFinal3eRaisonner,
       CASE WHEN (CAST(ResFinal3eCommuniquerLangueSeconde AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResFinal3eCommuniquerLangueSeconde END AS ResFinal3eCommuniquerLangueSeconde,
       CASE WHEN (CAST(ResFinal3eLireLangueSeconde AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResFinal3eLireLangueSeconde END AS ResFinal3eLireLangueSeconde,
       CASE WHEN (CAST(ResFinal3eEcrireLangueSeconde AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResFinal3eEcrireLangueSeconde END AS ResFinal3eEcrireLangueSeconde,
       CASE WHEN (CAST(NbAbsencesMotivees3eEtape1 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesMotivees3eEtape1 END AS NbAbsencesMotivees3eEtape1,
       CASE WHEN (CAST(NbAbsencesNonMotivees3eEtape1 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesNonMotivees3eEtape1 END AS NbAbsencesNonMotivees3eEtape1,
       CASE WHEN (CAST(NbRetards3eEtape1 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbRetards3eEtape1 END AS NbRetards3eEtape1,
       CASE WHEN (CAST(NbAbsencesMotivees3eEtape2 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesMotivees3eEtape2 END AS NbAbsencesMotivees3eEtape2,
       CASE WHEN (CAST(NbAbsencesNonMotivees3eEtape2 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesNonMotivees3eEtape2 END AS NbAbsencesNonMotivees3eEtape2,
       CASE WHEN (CAST(NbRetards3eEtape2 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbRetards3eEtape2 END AS NbRetards3eEtape2,
       CASE WHEN (CAST(NbAbsencesMotivees3eEtape3 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesMotivees3eEtape3 END AS NbAbsencesMotivees3eEtape3,
       CASE WHEN (CAST(NbAbsencesNonMotivees3eEtape3 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbAbsencesNonMotivees3eEtape3 END AS NbAbsencesNonMotivees3eEtape3,
       CASE WHEN (CAST(NbRetards3eEtape3 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NbRetards3eEtape3 END AS NbRetards3eEtape3,
       IndPlanIntervention3e,
       IndEHDAA3e,
       IndMesureAide3e,
       CASE WHEN (CAST(NotePassageExamenEcriture AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE NotePassageExamenEcriture END AS NotePassageExamenEcriture,
       CASE WHEN (CAST(ResExamen AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResExamen END AS ResExamen,
       CASE WHEN (CAST(IndEchecEcritureExamen AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE IndEchecEcritureExamen END AS IndEchecEcritureExamen,
       ModelePredictif,
       TypeDataset,
       CASE WHEN (CAST(Prediction AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Prediction END AS Prediction,
       CASE WHEN (CAST(PredictionProbabilite AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE PredictionProbabilite END AS PredictionProbabilite
FROM pupils_g6 WHERE TypeDataset IN ('Prediction', 'StagingPrediction')
