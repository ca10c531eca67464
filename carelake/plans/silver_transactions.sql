-- First loaded version of each billing transaction, namespaced and flagged.
WITH one AS (
  SELECT * EXCLUDE rn FROM (
    SELECT *, row_number() OVER (PARTITION BY datasource, transactionid
      ORDER BY landing_date NULLS LAST, modifieddate DESC NULLS LAST, datasource NULLS LAST,
        transactionid NULLS LAST, encounterid NULLS LAST, patientid NULLS LAST, providerid NULLS LAST,
        deptid NULLS LAST, visitdate NULLS LAST, servicedate NULLS LAST, paiddate NULLS LAST,
        visittype NULLS LAST, amount NULLS LAST, amounttype NULLS LAST, paidamount NULLS LAST,
        claimid NULLS LAST, payorid NULLS LAST, procedurecode NULLS LAST, icdcode NULLS LAST,
        lineofbusiness NULLS LAST, medicaidid NULLS LAST, medicareid NULLS LAST, insertdate NULLS LAST,
        modifieddate NULLS LAST) AS rn
    FROM hosp_transactions) WHERE rn = 1
), p AS (SELECT *, CASE datasource WHEN 'hospital_a' THEN 'HA-' WHEN 'hospital_b' THEN 'HB-' END AS pre FROM one)
SELECT pre || transactionid AS transaction_id, transactionid AS src_transaction_id, pre || deptid AS dept_id,
       pre || providerid AS provider_id, pre || claimid AS claim_id,
       CASE datasource WHEN 'hospital_a' THEN replace(patientid, 'HOSP1', 'HA-')
                       ELSE replace(patientid, 'HOSP2', 'HB-') END AS patient_id,
       pre || encounterid AS encounter_id, medicareid AS medicare_id, medicaidid AS medicaid_id,
       payorid AS payor_id, icdcode AS icd_code, CAST(procedurecode AS VARCHAR) AS procedure_code,
       visittype AS visit_type, lineofbusiness AS line_of_business, amounttype AS amount_type, amount,
       paidamount AS paid_amount, CAST(epoch_ms(servicedate) AS DATE) AS service_date,
       CAST(epoch_ms(visitdate) AS DATE) AS visit_date, CAST(epoch_ms(paiddate) AS DATE) AS paid_date,
       epoch_ms(insertdate) AS created_at, epoch_ms(modifieddate) AS updated_at,
       datasource AS _source_system,
       (deptid IS NULL OR providerid IS NULL OR claimid IS NULL OR patientid IS NULL OR encounterid IS NULL
        OR medicareid IS NULL OR medicaidid IS NULL OR payorid IS NULL OR icdcode IS NULL
        OR procedurecode IS NULL OR visittype IS NULL OR lineofbusiness IS NULL OR amounttype IS NULL
        OR amount IS NULL OR servicedate IS NULL OR visitdate IS NULL) AS _is_quarantined
FROM p
