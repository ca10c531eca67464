-- uses: bronze_claims
-- Newest row per claim and hospital (day precision, ties to the smallest row), namespaced.
WITH ranked AS (
  SELECT * EXCLUDE rn FROM (
    SELECT *, row_number() OVER (PARTITION BY claimid, _source_system
      ORDER BY CAST(modifieddate AS DATE) DESC NULLS LAST, claimid NULLS LAST, transactionid NULLS LAST,
        patientid NULLS LAST, encounterid NULLS LAST, providerid NULLS LAST, deptid NULLS LAST,
        servicedate NULLS LAST, claimdate NULLS LAST, payorid NULLS LAST, claimamount NULLS LAST,
        paidamount NULLS LAST, claimstatus NULLS LAST, payortype NULLS LAST, deductible NULLS LAST,
        coinsurance NULLS LAST, copay NULLS LAST, insertdate NULLS LAST) AS rn
    FROM bronze_claims) WHERE rn = 1
), p AS (
  SELECT *, CASE _source_system WHEN 'hospital_a' THEN 'HA-' WHEN 'hospital_b' THEN 'HB-' END AS pre
  FROM ranked
)
SELECT pre || claimid AS claim_id, claimid AS src_claim_id, pre || transactionid AS transaction_id,
       CASE WHEN starts_with(patientid, 'HOSP1') THEN replace(patientid, 'HOSP1', 'HA-')
            WHEN starts_with(patientid, 'HOSP2') THEN replace(patientid, 'HOSP2', 'HB-')
            ELSE patientid END AS patient_id,
       pre || encounterid AS encounter_id, pre || providerid AS provider_id, pre || deptid AS dept_id,
       CAST(servicedate AS DATE) AS service_date, CAST(claimdate AS DATE) AS claim_date,
       payorid AS payor_id, claimamount AS claim_amount, paidamount AS paid_amount,
       claimstatus AS claim_status, payortype AS payor_type, deductible, coinsurance, copay,
       CAST(CAST(insertdate AS DATE) AS TIMESTAMP) AS created_at,
       CAST(CAST(modifieddate AS DATE) AS TIMESTAMP) AS updated_at,
       _source_system, claimid IS NULL AS _is_quarantined
FROM p
