-- uses: bronze_cpt_codes, bronze_claims, silver_departments, silver_cpt_codes, silver_claims, silver_providers, silver_patients, silver_encounters, silver_transactions
-- Rows and quarantined rows per silver table and hospital.
WITH r AS (
  SELECT 'departments' AS table_name, _source_system, _is_quarantined FROM silver_departments
  UNION ALL SELECT 'cpt_codes', 'shared', _is_quarantined FROM silver_cpt_codes
  UNION ALL SELECT 'claim_data', _source_system, _is_quarantined FROM silver_claims
  UNION ALL SELECT 'providers', _source_system, _is_quarantined FROM silver_providers WHERE is_current
  UNION ALL SELECT 'patients', _source_system, _is_quarantined FROM silver_patients WHERE is_current
  UNION ALL SELECT 'encounters', _source_system, _is_quarantined FROM silver_encounters
  UNION ALL SELECT 'transactions', _source_system, _is_quarantined FROM silver_transactions
)
SELECT table_name, _source_system, count(*) AS total_rows, count(*) FILTER (WHERE _is_quarantined) AS quarantined_rows,
       count(*) FILTER (WHERE _is_quarantined) * 1.0 / count(*) AS quarantined_share
FROM r GROUP BY ALL
