"""Declared table contracts of the pupil risk data.

Column names follow the source schemas of the school data and must match them
exactly; the lists below are stated in the order the contracts declare.
"""

from __future__ import annotations

from pyspark.sql import types as T

GRADE4 = "ERE4P"
GRADE6 = "ERE6P"

# A cohort is one organisation, prediction year and prediction moment.
COHORT = ["Organisme", "AnneePrediction", "Precision"]

LABEL = "IndEchecEcritureExamen"
LABEL_ORIGINAL = "IndEchecEcritureExamenOriginal"
PROBABILITY = "PredictionProbabilite"
PREDICTION = "Prediction"
DATASET_KIND = "TypeDataset"

# Row kinds stored in TypeDataset; history (training) rows carry null.
KIND_TEST = "Test"
KIND_PREDICTION = "Prediction"
KIND_STAGING_TEST = "StagingTest"
KIND_STAGING_PREDICTION = "StagingPrediction"

# Dataset stages and splits of the versioned store.
STAGES = ["raw", "raw_remove_impute", "prepared"]
SPLITS = ["train", "test", "subset_train", "subset_test", "subset_test_fairness", "none"]

# Nine columns that identify one pupil record of a cohort extract.
ROW_KEY = ["IdClient", "AnneePrediction", "Precision", "Organisme", "Fiche",
           "Annee", "Ecole", "Sexe", "GroupeRepere"]

S, L, D = T.StringType(), T.LongType(), T.DoubleType()

# Grade 4 pupil record: the 38 typed columns, in the order of the delivered table.
GRADE4_TYPES: list[tuple[str, T.DataType]] = [
    ("IdClient", S), ("AnneePrediction", S), ("Precision", S), ("Organisme", S),
    ("Fiche", S), ("Annee", S), ("Ecole", S), ("Sexe", S), ("GroupeRepere", S),
    ("Age30Septembre", L), ("IndFrancophone", L), ("IndEHDAA", L), ("IndPlanIntervention", L),
    ("ResultatFinal3eCommuniquer", D), ("ResultatFinal3eLire", D), ("ResultatFinal3eEcrire", D),
    ("ResultatFinal3eResoudre", D), ("ResultatFinal3eRaisonner", D),
    ("NbAbsencesMotivees3e", D), ("NbAbsencesNonMotivees3e", D), ("NbRetards3e", D),
    ("IndEchecEcritureExamen", D),
    ("RESULTAT_ECRITURE_ETAPE_1_4E_ANNEE", D), ("RESULTAT_ECRITURE_ETAPE_2_4E_ANNEE", D),
    ("RESULTAT_LIRE_ETAPE_1_4E_ANNEE", D), ("RESULTAT_LIRE_ETAPE_2_4E_ANNEE", D),
    ("RESULTAT_COMMUNIQUER_ETAPE_1_4E_ANNEE", D), ("RESULTAT_COMMUNIQUER_ETAPE_2_4E_ANNEE", D),
    ("RESULTAT_RAISONNER_ETAPE_1_4E_ANNEE", D), ("RESULTAT_RAISONNER_ETAPE_2_4E_ANNEE", D),
    ("RESULTAT_RESOUDRE_ETAPE_1_4E_ANNEE", D), ("RESULTAT_RESOUDRE_ETAPE_2_4E_ANNEE", D),
    ("NotePassageExamenEcriture", D), ("ResultatExamen", D),
    ("TypeDataset", S), ("Prediction", D), ("PredictionProbabilite", D),
    ("IndEchecEcritureExamenOriginal", D),
]
GRADE4_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in GRADE4_TYPES])

# Grade 4 results contract: 37 columns in declared order (the label before
# imputation is not part of it).
GRADE4_RESULT_COLUMNS = [
    "IdClient", "AnneePrediction", "Precision", "Organisme", "Fiche", "Annee", "Ecole",
    "Sexe", "GroupeRepere", "Age30Septembre", "IndFrancophone", "IndEHDAA",
    "IndPlanIntervention", "ResultatFinal3eCommuniquer", "ResultatFinal3eLire",
    "ResultatFinal3eEcrire", "ResultatFinal3eResoudre", "ResultatFinal3eRaisonner",
    "NbAbsencesMotivees3e", "NbAbsencesNonMotivees3e", "NbRetards3e", "IndEchecEcritureExamen",
    "RESULTAT_ECRITURE_ETAPE_1_4E_ANNEE", "RESULTAT_LIRE_ETAPE_1_4E_ANNEE",
    "RESULTAT_COMMUNIQUER_ETAPE_1_4E_ANNEE", "RESULTAT_RAISONNER_ETAPE_1_4E_ANNEE",
    "RESULTAT_RESOUDRE_ETAPE_1_4E_ANNEE", "RESULTAT_ECRITURE_ETAPE_2_4E_ANNEE",
    "RESULTAT_LIRE_ETAPE_2_4E_ANNEE", "RESULTAT_COMMUNIQUER_ETAPE_2_4E_ANNEE",
    "RESULTAT_RAISONNER_ETAPE_2_4E_ANNEE", "RESULTAT_RESOUDRE_ETAPE_2_4E_ANNEE",
    "NotePassageExamenEcriture", "ResultatExamen", "TypeDataset", "Prediction",
    "PredictionProbabilite",
]

# Legacy names of the grade 4 results table: the twelve columns that differ,
# paired by position between the current and the legacy column lists.
GRADE4_LEGACY_NAMES = {
    "Organisme": "ORG",
    "Fiche": "FICHE",
    "Annee": "ANNEE",
    "Ecole": "COD_ECOLE",
    "Sexe": "COD_SEXE_ELEVE",
    "GroupeRepere": "COD_GROUPE_REPERE",
    "Age30Septembre": "AGE_30_SEPTEMBRE",
    "IndFrancophone": "IND_FRANCOPHONE",
    "IndEHDAA": "IND_AVEC_EHDAA",
    "IndPlanIntervention": "IND_PLAN_INTERVENTION_EHDAA",
    "IndEchecEcritureExamen": "IND_ECHEC_ECRITURE_EX_4E_ANNEE",
    "NotePassageExamenEcriture": "NotePassageExamenEcriture4e",
}

# Grade 6 results contract: 173 columns in declared order, in blocks of
# identity and family, grade 6 terms, then grade 5, 4 and 3 history, the
# label context and the stored prediction.
GRADE6_CORE = [
    "IdClient", "AnneePrediction", "Precision", "Organisme", "Fiche", "Annee", "Sexe",
    "GroupeRepere", "Age30Septembre", "IndFrancophone", "IndDoubleurAnneePrecedente",
    "IndDoubleurAnneeCourante", "NbAnneesRedoublees", "IndRedoublement", "RepondantPere",
    "RepondantMere", "RepondantTuteur", "InterdictionPere", "InterdictionMere",
    "InterdictionTuteur", "DecesPere", "DecesMere", "ScolaritePere", "ScolariteMere",
    "LieuNaissance", "CategorieLinguistique", "StatutGeneration",
]
GRADE6_YEAR6 = [
    "Ecole", "ResEtape1Ecrire", "ResEtape2Ecrire", "ResEtape1Lire", "ResEtape2Lire",
    "ResEtape1Communiquer", "ResEtape2Communiquer", "ResEtape1Raisonner", "ResEtape2Raisonner",
    "ResEtape1Resoudre", "ResEtape2Resoudre", "ResEtape1CommuniquerLangueSeconde",
    "ResEtape2CommuniquerLangueSeconde", "ResEtape1LireLangueSeconde",
    "ResEtape2LireLangueSeconde", "ResEtape1EcrireLangueSeconde", "ResEtape2EcrireLangueSeconde",
    "NbAbsencesMotiveesEtape1", "NbAbsencesNonMotiveesEtape1", "NbRetardsEtape1",
    "NbAbsencesMotiveesEtape2", "NbAbsencesNonMotiveesEtape2", "NbRetardsEtape2",
    "IndPlanIntervention", "IndEHDAA", "IndMesureAide", "IMSERangDecile", "NbEcolesFrequentees",
]
GRADE6_YEAR5 = [
    "ResFinal5eCommuniquer", "ResFinal5eLire", "ResFinal5eEcrire", "ResFinal5eResoudre",
    "ResFinal5eRaisonner", "ResFinal5eCommuniquerLangueSeconde", "ResFinal5eLireLangueSeconde",
    "ResFinal5eEcrireLangueSeconde", "Res5eEtape1Ecrire", "Res5eEtape2Ecrire",
    "Res5eEtape3Ecrire", "Res5eEtape1Lire", "Res5eEtape2Lire", "Res5eEtape3Lire",
    "Res5eEtape1Communiquer", "Res5eEtape2Communiquer", "Res5eEtape3Communiquer",
    "Res5eEtape1Raisonner", "Res5eEtape2Raisonner", "Res5eEtape3Raisonner",
    "Res5eEtape1Resoudre", "Res5eEtape2Resoudre", "Res5eEtape3Resoudre",
    "Res5eEtape1CommuniquerLangueSeconde", "Res5eEtape2CommuniquerLangueSeconde",
    "Res5eEtape3CommuniquerLangueSeconde", "Res5eEtape1LireLangueSeconde",
    "Res5eEtape2LireLangueSeconde", "Res5eEtape3LireLangueSeconde",
    "Res5eEtape1EcrireLangueSeconde", "Res5eEtape2EcrireLangueSeconde",
    "Res5eEtape3EcrireLangueSeconde", "NbAbsencesMotivees5eEtape1",
    "NbAbsencesNonMotivees5eEtape1", "NbRetards5eEtape1", "NbAbsencesMotivees5eEtape2",
    "NbAbsencesNonMotivees5eEtape2", "NbRetards5eEtape2", "NbAbsencesMotivees5eEtape3",
    "NbAbsencesNonMotivees5eEtape3", "NbRetards5eEtape3", "IndPlanIntervention5e",
    "IndEHDAA5e", "IndMesureAide5e", "IMSERangDecile5e", "NbEcolesFrequentees5e",
]
GRADE6_YEAR4 = [
    "ResFinal4eCommuniquer", "ResFinal4eLire", "ResFinal4eEcrire", "ResFinal4eResoudre",
    "ResFinal4eRaisonner", "ResFinal4eCommuniquerLangueSeconde", "ResFinal4eLireLangueSeconde",
    "ResFinal4eEcrireLangueSeconde", "Res4eEtape1Ecrire", "Res4eEtape2Ecrire",
    "Res4eEtape3Ecrire", "Res4eEtape1Lire", "Res4eEtape2Lire", "Res4eEtape3Lire",
    "Res4eEtape1Communiquer", "Res4eEtape2Communiquer", "Res4eEtape3Communiquer",
    "Res4eEtape1Raisonner", "Res4eEtape2Raisonner", "Res4eEtape3Raisonner",
    "Res4eEtape1Resoudre", "Res4eEtape2Resoudre", "Res4eEtape3Resoudre",
    "Res4eEtape1CommuniquerLangueSeconde", "Res4eEtape2CommuniquerLangueSeconde",
    "Res4eEtape3CommuniquerLangueSeconde", "Res4eEtape1LireLangueSeconde",
    "Res4eEtape2LireLangueSeconde", "Res4eEtape3LireLangueSeconde",
    "Res4eEtape1EcrireLangueSeconde", "Res4eEtape2EcrireLangueSeconde",
    "Res4eEtape3EcrireLangueSeconde", "NbAbsencesMotivees4eEtape1",
    "NbAbsencesNonMotivees4eEtape1", "NbRetards4eEtape1", "NbAbsencesMotivees4eEtape2",
    "NbAbsencesNonMotivees4eEtape2", "NbRetards4eEtape2", "NbAbsencesMotivees4eEtape3",
    "NbAbsencesNonMotivees4eEtape3", "NbRetards4eEtape3", "IndPlanIntervention4e",
    "IndEHDAA4e", "IndMesureAide4e", "ResExamen4e",
]
GRADE6_YEAR3 = [
    "ResFinal3eCommuniquer", "ResFinal3eLire", "ResFinal3eEcrire", "ResFinal3eResoudre",
    "ResFinal3eRaisonner", "ResFinal3eCommuniquerLangueSeconde", "ResFinal3eLireLangueSeconde",
    "ResFinal3eEcrireLangueSeconde", "NbAbsencesMotivees3eEtape1",
    "NbAbsencesNonMotivees3eEtape1", "NbRetards3eEtape1", "NbAbsencesMotivees3eEtape2",
    "NbAbsencesNonMotivees3eEtape2", "NbRetards3eEtape2", "NbAbsencesMotivees3eEtape3",
    "NbAbsencesNonMotivees3eEtape3", "NbRetards3eEtape3", "IndPlanIntervention3e",
    "IndEHDAA3e", "IndMesureAide3e",
]
GRADE6_LABEL_CONTEXT = ["NotePassageExamenEcriture", "ResExamen", "IndEchecEcritureExamen"]
GRADE6_PREDICTION = ["ModelePredictif", "TypeDataset", "Prediction", "PredictionProbabilite"]
GRADE6_RESULT_COLUMNS = (GRADE6_CORE + GRADE6_YEAR6 + GRADE6_YEAR5 + GRADE6_YEAR4
                         + GRADE6_YEAR3 + GRADE6_LABEL_CONTEXT + GRADE6_PREDICTION)

# Grade 6 text columns; of the rest, these are integers and all others doubles.
GRADE6_TEXT = {
    "IdClient", "AnneePrediction", "Precision", "Organisme", "Fiche", "Annee", "Sexe",
    "GroupeRepere", "ScolaritePere", "ScolariteMere", "LieuNaissance", "CategorieLinguistique",
    "StatutGeneration", "Ecole", "TypeDataset",
}
GRADE6_INTEGER = {
    "Age30Septembre", "IndFrancophone", "IndDoubleurAnneePrecedente", "IndDoubleurAnneeCourante",
    "NbAnneesRedoublees", "IndRedoublement", "RepondantPere", "RepondantMere", "RepondantTuteur",
    "InterdictionPere", "InterdictionMere", "InterdictionTuteur", "DecesPere", "DecesMere",
    "IndPlanIntervention", "IndEHDAA", "IndMesureAide",
    "IndPlanIntervention5e", "IndEHDAA5e", "IndMesureAide5e",
    "IndPlanIntervention4e", "IndEHDAA4e", "IndMesureAide4e",
    "IndPlanIntervention3e", "IndEHDAA3e", "IndMesureAide3e", "ModelePredictif",
}


def _grade6_type(name: str) -> T.DataType:
    if name in GRADE6_TEXT:
        return S
    if name in GRADE6_INTEGER:
        return L
    return D


GRADE6_RESULT_SCHEMA = T.StructType(
    [T.StructField(n, _grade6_type(n), True) for n in GRADE6_RESULT_COLUMNS])
GRADE4_RESULT_SCHEMA = T.StructType(
    [T.StructField(n, dict(GRADE4_TYPES)[n], True) for n in GRADE4_RESULT_COLUMNS])

# Writing mark used for the risk zones, by prediction moment.
GRADE4_MOMENT_MARKS = {
    "0": "ResultatFinal3eEcrire",
    "1": "RESULTAT_ECRITURE_ETAPE_1_4E_ANNEE",
    "2": "RESULTAT_ECRITURE_ETAPE_2_4E_ANNEE",
}
GRADE6_MOMENT_MARKS = {
    "0": "ResFinal5eEcrire",
    "1": "ResEtape1Ecrire",
    "2": "ResEtape2Ecrire",
}

# Grade 4 features of the robust scaler: the five grade 3 final marks and the
# three grade 3 absence counts.
GRADE4_MARKS_3E = ["ResultatFinal3eCommuniquer", "ResultatFinal3eLire", "ResultatFinal3eEcrire",
                   "ResultatFinal3eResoudre", "ResultatFinal3eRaisonner"]
GRADE4_ABSENCES_3E = ["NbAbsencesMotivees3e", "NbAbsencesNonMotivees3e", "NbRetards3e"]
GRADE4_SCALED_FEATURES = GRADE4_MARKS_3E + GRADE4_ABSENCES_3E

# Sensitive attributes and the value each is compared with.
FAIRNESS_REFERENCE = {"Sexe": "M", "IndFrancophone": "1", "IndEHDAA": "1"}

# Acceptance limits per prediction moment: the false negative rate must not
# exceed its limit and the MCC must reach its limit.
FNR_LIMITS = {"0": 0.40, "1": 0.35, "2": 0.35}
MCC_LIMITS = {"0": 0.15, "1": 0.15, "2": 0.15}

# Client configuration: 8 typed columns and the defaults used when a client
# and year has no configuration (cut-off, FNR and predicted-rate targets in percent).
CONFIG_TYPES: list[tuple[str, T.DataType]] = [
    ("IdClient", S), ("Annee", S), ("CutOffPrediction", L), ("ScoreFNR", L), ("ScoreTPE", L),
    ("DatePrevu1erePrediction", T.TimestampType()), ("DatePrevu2ePrediction", T.TimestampType()),
    ("DatePrevu3ePrediction", T.TimestampType()),
]
DEFAULT_CUT_OFF = 50
DEFAULT_SCORE_FNR = 25
DEFAULT_SCORE_TPE = 35

# Run plan of cohort jobs, all text.
RUN_PLAN_COLUMNS = [
    "sujet", "no_organisme", "prediction_pour_annee", "prediction_numero",
    "IN_nom_experience", "IN_est_fait", "IN_code_sortie", "IN_est_verifie", "IN_id_serie",
    "IN_date_execution", "TP_nom_experience", "TP_est_fait", "TP_code_sortie", "TP_est_verifie",
    "TP_id_serie", "TP_date_execution", "TP_est_verifie_par_assistant",
]
PLAN_KEY = ["sujet", "no_organisme", "prediction_pour_annee", "prediction_numero"]
STATUS_COMPLETE = "Complete"
STATUS_ERROR = "Erreur"
STATUS_CANCELLED = "Annulé"


def double_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
