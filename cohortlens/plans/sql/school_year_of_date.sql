-- School year of each delivery's UTC scoring time.
WITH s AS (SELECT score_id, CAST(scored_at AS TIMESTAMP) AS ts, AnneePrediction FROM model_scores),
y AS (SELECT *, lpad(CAST(year(ts) - CASE WHEN month(ts) < 7 THEN 1 ELSE 0 END AS VARCHAR), 4, '0') AS school_year FROM s)
SELECT score_id, ts AS scored_at, school_year, coalesce(school_year = AnneePrediction, false) AS matches_cohort FROM y
