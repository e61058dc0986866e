SELECT listed.*, num_encounters, billed::DOUBLE AS total_billed_amount, paid::DOUBLE AS revenue_generated,
       sign(paid) * (((abs(paid) * 200)::HUGEINT + payments) // nullif(2 * payments, 0)) / 100
           AS average_revenue_per_transaction,
       patient_volume
FROM (SELECT DISTINCT hospital_source, dept_id AS src_dept_id, dept_name FROM department_rows) listed,
LATERAL (
    SELECT count(DISTINCT encounter_id) AS num_encounters
    FROM encounter_versions e
    WHERE e.hospital_source = listed.hospital_source AND department_id = src_dept_id AND expired_on IS NULL
),
LATERAL (
    SELECT sum(exact_amount) AS billed, sum(exact_paid) AS paid, count(exact_paid) AS payments,
           count(DISTINCT patient_id) AS patient_volume
    FROM transaction_versions t
    WHERE t.hospital_source = listed.hospital_source AND dept_id = src_dept_id AND expired_on IS NULL
)
