SELECT staff.*, num_encounters, (billed * visit_rows * claim_rows)::DOUBLE AS total_billed_amount,
       (paid * visit_rows * claim_rows)::DOUBLE AS total_paid_amount, total_claims, approved_claims,
       ((approved_claims * 20000 + total_claims) // nullif(2 * total_claims, 0)) / 100 AS claims_success_rate
FROM (
    SELECT DISTINCT provider_code AS w_provider_id, full_name AS provider_fullname, dept_id, specialization
    FROM provider_rows
) staff,
LATERAL (
    SELECT count(DISTINCT encounter_id) AS num_encounters, greatest(count(*), 1) AS visit_rows
    FROM encounter_versions WHERE provider_id = w_provider_id
),
LATERAL (
    SELECT sum(exact_amount) AS billed, sum(exact_paid) AS paid
    FROM transaction_versions WHERE provider_id = w_provider_id
),
LATERAL (
    SELECT count(DISTINCT claim_id) AS total_claims, greatest(count(*), 1) AS claim_rows,
           count(DISTINCT claim_id) FILTER (lower(claim_status) = 'approved') AS approved_claims
    FROM claim_versions WHERE provider_id = w_provider_id
)
