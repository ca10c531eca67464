-- uses: silver_transactions
-- Diagnosis code frequency per month and hospital with its rank.
WITH c AS (
  SELECT upper(trim(icd_code)) AS icd, strftime(service_date, '%Y-%m') AS report_month, _source_system,
         count(*) AS transactions, count(DISTINCT patient_id) AS patients
  FROM silver_transactions WHERE NOT _is_quarantined GROUP BY ALL
)
SELECT *, CAST(row_number() OVER (PARTITION BY report_month, _source_system ORDER BY transactions DESC, icd)
               AS INTEGER) AS rank
FROM c
