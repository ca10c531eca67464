-- Type-2 patient history of both hospitals with the SSN replaced by its digest.
WITH raw AS (
  SELECT 'hospital_a' AS datasource, patientid, firstname, lastname, middlename, ssn, phonenumber, gender,
         dob, address, modifieddate, landing_date FROM patients_a
  UNION ALL
  SELECT 'hospital_b', id, f_name, l_name, m_name, ssn, phonenumber, gender, dob, address, modifieddate,
         landing_date FROM patients_b
), c AS (
  SELECT CASE datasource WHEN 'hospital_a' THEN replace(patientid, 'HOSP1', 'HA-')
                         ELSE replace(patientid, 'HOSP2', 'HB-') END AS patient_id,
         patientid AS src_patient_id, sha256(coalesce(ssn, '')) AS ssn_hash,
         CAST(epoch_ms(dob) AS DATE) AS date_of_birth, firstname AS first_name, lastname AS last_name,
         middlename AS middle_name, phonenumber AS phone_number, address, gender,
         epoch_ms(modifieddate) AS updated_at, datasource AS _source_system, landing_date, ssn,
         modifieddate, patientid AS r1, firstname AS r2, lastname AS r3, middlename AS r4, ssn AS r5,
         phonenumber AS r6, gender AS r7, dob AS r8, address AS r9
  FROM raw
), one AS (
  SELECT * EXCLUDE rn FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_id, _source_system, landing_date
      ORDER BY modifieddate DESC NULLS LAST, r1 NULLS LAST, r2 NULLS LAST, r3 NULLS LAST, r4 NULLS LAST,
               r5 NULLS LAST, r6 NULLS LAST, r7 NULLS LAST, r8 NULLS LAST, r9 NULLS LAST) AS rn
    FROM c) WHERE rn = 1
), h AS (
  SELECT *, sha256(coalesce(ssn, '') || '|' || coalesce(CAST(date_of_birth AS VARCHAR), '') || '|'
           || coalesce(first_name, '') || '|' || coalesce(last_name, '') || '|' || coalesce(middle_name, '')
           || '|' || coalesce(phone_number, '') || '|' || coalesce(address, '') || '|'
           || coalesce(gender, '')) AS _row_hash,
         CAST(landing_date AS TIMESTAMP) AS bt
  FROM one
), opened AS (
  SELECT * EXCLUDE prev FROM (
    SELECT *, lag(_row_hash) OVER (PARTITION BY patient_id, _source_system ORDER BY bt) AS prev FROM h)
  WHERE prev IS NULL OR prev <> _row_hash
)
SELECT sha256(_source_system || '|' || patient_id || '|' || strftime(bt, '%Y-%m-%d %H:%M:%S')) AS patient_sk,
       patient_id, src_patient_id, ssn_hash, date_of_birth, first_name, last_name, middle_name,
       phone_number, address, gender, updated_at, _source_system, _row_hash,
       (date_of_birth IS NULL OR first_name IS NULL OR last_name IS NULL OR gender IS NULL) AS _is_quarantined,
       lead(bt) OVER (PARTITION BY patient_id, _source_system ORDER BY bt) IS NULL AS is_current,
       bt AS effective_from,
       lead(bt) OVER (PARTITION BY patient_id, _source_system ORDER BY bt) AS effective_to
FROM opened
