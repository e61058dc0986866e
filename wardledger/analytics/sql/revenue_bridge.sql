WITH per_code AS (
    SELECT hospital_source, date_trunc('month', service_day)::DATE AS service_month, procedure_code,
           count(*) AS charges, (sum(exact_amount) * 100)::HUGEINT AS cents
    FROM transaction_latest
    WHERE service_day IS NOT NULL AND procedure_code IS NOT NULL AND exact_amount > 0
    GROUP BY ALL
),
monthly AS (
    SELECT c.hospital_source, c.service_month, sum(c.charges) AS charges, sum(c.cents) AS cents,
           coalesce(sum(c.cents - (2 * p.cents * c.charges + p.charges) // (2 * p.charges)), 0) AS price
    FROM per_code c
    LEFT JOIN per_code p ON p.hospital_source = c.hospital_source AND p.procedure_code = c.procedure_code
                        AND p.service_month + INTERVAL 1 MONTH = c.service_month
    GROUP BY ALL
)
SELECT hospital_source, service_month, charges::BIGINT AS charge_count, cents / 100 AS billed,
       difference / 100 AS billed_change, volume / 100 AS volume_effect,
       (difference - volume - price) / 100 AS mix_effect, price / 100 AS price_effect
FROM (
    SELECT c.*, c.cents - p.cents AS difference,
           (2 * p.cents * c.charges + p.charges) // (2 * p.charges) - p.cents AS volume
    FROM monthly c
    JOIN monthly p ON p.hospital_source = c.hospital_source AND p.service_month + INTERVAL 1 MONTH = c.service_month
)
