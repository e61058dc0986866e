WITH visit_codes AS (
    SELECT *, count(*) OVER (PARTITION BY code) AS visits
    FROM (
        SELECT DISTINCT encounter_id || hospital_source AS visit, procedure_code AS code FROM transaction_latest
        WHERE exact_amount > 0 AND visit IS NOT NULL AND code IS NOT NULL
    )
)
SELECT a.code AS code_a, b.code AS code_b, count(*) AS visits_both, a.visits AS visits_a, b.visits AS visits_b,
       visits_both / visits_a AS confidence,
       visits_both * (SELECT count(DISTINCT visit) FROM visit_codes) / (visits_a * visits_b) AS lift
FROM visit_codes a JOIN visit_codes b ON a.visit = b.visit AND a.code < b.code
GROUP BY code_a, code_b, visits_a, visits_b
HAVING visits_both >= 3
