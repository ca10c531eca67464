-- First loaded version of each encounter (earliest landing day, newest modification, smallest row).
WITH one AS (
  SELECT * EXCLUDE rn FROM (
    SELECT *, row_number() OVER (PARTITION BY datasource, encounterid
      ORDER BY landing_date NULLS LAST, modifieddate DESC NULLS LAST, datasource NULLS LAST,
        encounterid NULLS LAST, patientid NULLS LAST, encounterdate NULLS LAST, encountertype NULLS LAST,
        providerid NULLS LAST, departmentid NULLS LAST, procedurecode NULLS LAST, inserteddate NULLS LAST,
        modifieddate NULLS LAST) AS rn
    FROM hosp_encounters) WHERE rn = 1
), p AS (SELECT *, CASE datasource WHEN 'hospital_a' THEN 'HA-' WHEN 'hospital_b' THEN 'HB-' END AS pre FROM one)
SELECT pre || encounterid AS encounter_id, encounterid AS src_encounter_id,
       CASE datasource WHEN 'hospital_a' THEN replace(patientid, 'HOSP1', 'HA-')
                       ELSE replace(patientid, 'HOSP2', 'HB-') END AS patient_id,
       pre || departmentid AS dept_id, pre || providerid AS provider_id, encountertype AS encounter_type,
       CAST(epoch_ms(encounterdate) AS DATE) AS encounter_date,
       CAST(procedurecode AS VARCHAR) AS procedure_code, epoch_ms(inserteddate) AS created_at,
       (patientid IS NULL OR departmentid IS NULL OR providerid IS NULL OR encountertype IS NULL
        OR encounterdate IS NULL OR procedurecode IS NULL) AS _is_quarantined,
       datasource AS _source_system
FROM p
