-- Right-closed bands of the grade 3 writing mark, lowest edge included.
WITH m AS (SELECT Fiche, CASE WHEN (CAST(ResultatFinal3eEcrire AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE ResultatFinal3eEcrire END AS mark
           FROM pupils_g4)
SELECT Fiche, mark,
       CASE WHEN mark >= 0 AND mark <= 59 THEN 1 WHEN mark > 59 AND mark <= 73 THEN 2
            WHEN mark > 73 AND mark <= 100 THEN 3 END::INTEGER AS band
FROM m
