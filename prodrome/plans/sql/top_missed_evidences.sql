-- uses: logged_interviews
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, evidence) AS INT) AS place, evidence,
       coalesce(question_en, evidence) AS question, count(*) AS n_patients,
       count(*) FILTER (list_contains(found, evidence)) AS n_unconfirmed
FROM (SELECT found, unnest(missed) AS evidence FROM logged_interviews) JOIN evidence_catalog USING (evidence)
GROUP BY evidence, question_en
QUALIFY place <= 10
