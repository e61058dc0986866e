SELECT staff.*, coalesce(sum(exact_amount), 0)::DOUBLE AS total_amount_charged
FROM (
    SELECT DISTINCT provider_code AS w_provider_id, full_name AS provider_fullname, dept_name AS department_name
    FROM provider_rows JOIN department_rows USING (dept_id)
    WHERE dept_name IS NOT NULL
) staff
JOIN transaction_versions t ON t.provider_id = w_provider_id AND NOT t.is_quarantined
GROUP BY ALL
