SELECT hospital_source, claim_id, service_day AS service_date, claim_day AS claim_date,
       exact_amount::DECIMAL(18, 2) AS claim_amount, exact_paid::DECIMAL(18, 2) AS paid_amount,
       exact_deductible::DECIMAL(18, 2) AS deductible, exact_coinsurance::DECIMAL(18, 2) AS coinsurance,
       exact_copay::DECIMAL(18, 2) AS copay, status AS claim_status,
       concat_ws(',',
           CASE WHEN coalesce(status, '') NOT IN ('approved', 'denied', 'pending') THEN 'bad_status' END,
           CASE WHEN c.claim_amount IS NOT NULL AND exact_amount IS NULL THEN 'claim_amount' END,
           CASE WHEN c.claim_date IS NOT NULL AND claim_day IS NULL THEN 'claim_date' END,
           CASE WHEN c.coinsurance IS NOT NULL AND exact_coinsurance IS NULL THEN 'coinsurance' END,
           CASE WHEN c.copay IS NOT NULL AND exact_copay IS NULL THEN 'copay' END,
           CASE WHEN c.deductible IS NOT NULL AND exact_deductible IS NULL THEN 'deductible' END,
           CASE WHEN claim_day < service_day THEN 'filed_before_service' END,
           CASE WHEN exact_paid < 0 THEN 'negative_paid' END,
           CASE WHEN exact_paid > exact_amount THEN 'overpaid' END,
           CASE WHEN c.paid_amount IS NOT NULL AND exact_paid IS NULL THEN 'paid_amount' END,
           CASE WHEN c.service_date IS NOT NULL AND service_day IS NULL THEN 'service_date' END) AS problems
FROM claim_latest c
