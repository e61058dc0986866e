SELECT dept_id AS src_dept_id, dept_name, hospital_source, dept_id || '-' || hospital_source AS dept_id,
       dept_id IS NULL OR dept_name IS NULL AS is_quarantined
FROM department_rows
