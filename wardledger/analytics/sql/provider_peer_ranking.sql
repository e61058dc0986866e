SELECT hospital_source, provider_code, specialization, transaction_count, collected::DOUBLE AS paid,
       count(*) OVER peers AS peer_count, avg(collected) OVER peers AS peer_mean_paid,
       rank() OVER (peers ORDER BY collected DESC) AS peer_rank
FROM (
    SELECT hospital_source, provider_code, min(lower(trim(specialization, ' '))) AS specialization
    FROM provider_rows
    WHERE provider_code IS NOT NULL
    GROUP BY ALL
) staff,
LATERAL (
    SELECT count(*) AS transaction_count, coalesce(sum(exact_paid), 0) AS collected
    FROM transaction_latest t
    WHERE t.hospital_source = staff.hospital_source AND t.provider_id = provider_code
)
WINDOW peers AS (PARTITION BY hospital_source, specialization)
