-- uses: silver_transactions
-- Quarantined transactions with the required source fields they lack.
WITH q AS (
  SELECT transaction_id, _source_system, service_date, list_filter([
    CASE WHEN dept_id IS NULL THEN 'deptid' END, CASE WHEN provider_id IS NULL THEN 'providerid' END,
    CASE WHEN claim_id IS NULL THEN 'claimid' END, CASE WHEN patient_id IS NULL THEN 'patientid' END,
    CASE WHEN encounter_id IS NULL THEN 'encounterid' END, CASE WHEN medicare_id IS NULL THEN 'medicareid' END,
    CASE WHEN medicaid_id IS NULL THEN 'medicaidid' END, CASE WHEN payor_id IS NULL THEN 'payorid' END,
    CASE WHEN icd_code IS NULL THEN 'icdcode' END, CASE WHEN procedure_code IS NULL THEN 'procedurecode' END,
    CASE WHEN visit_type IS NULL THEN 'visittype' END, CASE WHEN line_of_business IS NULL THEN 'lineofbusiness' END,
    CASE WHEN amount_type IS NULL THEN 'amounttype' END, CASE WHEN amount IS NULL THEN 'amount' END,
    CASE WHEN service_date IS NULL THEN 'servicedate' END, CASE WHEN visit_date IS NULL THEN 'visitdate' END
  ], lambda x: x IS NOT NULL) AS missing_fields
  FROM silver_transactions WHERE _is_quarantined
)
SELECT *, CAST(len(missing_fields) AS INTEGER) AS missing_count FROM q
