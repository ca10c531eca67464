-- uses: silver_patients
-- Attributes that changed in each later patient version (NULL and '' equal).
WITH v AS (
  SELECT patient_id, _source_system, effective_from,
         coalesce(ssn_hash, '') AS a1, coalesce(CAST(date_of_birth AS VARCHAR), '') AS a2,
         coalesce(first_name, '') AS a3, coalesce(last_name, '') AS a4, coalesce(middle_name, '') AS a5,
         coalesce(phone_number, '') AS a6, coalesce(address, '') AS a7, coalesce(gender, '') AS a8,
         row_number() OVER w AS version_no,
         lag(coalesce(ssn_hash, '')) OVER w AS p1, lag(coalesce(CAST(date_of_birth AS VARCHAR), '')) OVER w AS p2,
         lag(coalesce(first_name, '')) OVER w AS p3, lag(coalesce(last_name, '')) OVER w AS p4,
         lag(coalesce(middle_name, '')) OVER w AS p5, lag(coalesce(phone_number, '')) OVER w AS p6,
         lag(coalesce(address, '')) OVER w AS p7, lag(coalesce(gender, '')) OVER w AS p8
  FROM silver_patients WINDOW w AS (PARTITION BY patient_id, _source_system ORDER BY effective_from)
)
SELECT patient_id, _source_system, CAST(version_no AS INTEGER) AS version_no, effective_from,
  list_filter([CASE WHEN a1 <> p1 THEN 'ssn_hash' END, CASE WHEN a2 <> p2 THEN 'date_of_birth' END,
               CASE WHEN a3 <> p3 THEN 'first_name' END, CASE WHEN a4 <> p4 THEN 'last_name' END,
               CASE WHEN a5 <> p5 THEN 'middle_name' END, CASE WHEN a6 <> p6 THEN 'phone_number' END,
               CASE WHEN a7 <> p7 THEN 'address' END, CASE WHEN a8 <> p8 THEN 'gender' END],
              lambda x: x IS NOT NULL) AS changed_columns
FROM v WHERE version_no >= 2
