-- Total, distinct and repeated rows per raw table and source.
WITH g AS (
  SELECT 'hosp_departments' AS table_name, source, sum(n) AS total_rows, count(*) AS distinct_rows
  FROM (SELECT datasource AS source, *, count(*) AS n FROM hosp_departments GROUP BY ALL) GROUP BY ALL
  UNION ALL
  SELECT 'hosp_providers', source, sum(n), count(*)
  FROM (SELECT datasource AS source, *, count(*) AS n FROM hosp_providers GROUP BY ALL) GROUP BY ALL
  UNION ALL
  SELECT 'patients_a', source, sum(n), count(*)
  FROM (SELECT 'hospital_a' AS source, *, count(*) AS n FROM patients_a GROUP BY ALL) GROUP BY ALL
  UNION ALL
  SELECT 'patients_b', source, sum(n), count(*)
  FROM (SELECT 'hospital_b' AS source, *, count(*) AS n FROM patients_b GROUP BY ALL) GROUP BY ALL
  UNION ALL
  SELECT 'hosp_encounters', source, sum(n), count(*)
  FROM (SELECT datasource AS source, *, count(*) AS n FROM hosp_encounters GROUP BY ALL) GROUP BY ALL
  UNION ALL
  SELECT 'hosp_transactions', source, sum(n), count(*)
  FROM (SELECT datasource AS source, *, count(*) AS n FROM hosp_transactions GROUP BY ALL) GROUP BY ALL
  UNION ALL
  SELECT 'claim_files', source, sum(n), count(*)
  FROM (SELECT CASE WHEN contains(source_file, 'hospital1') THEN 'hospital_a' ELSE 'hospital_b' END AS source,
               * EXCLUDE (source_file), count(*) AS n FROM claim_files GROUP BY ALL) GROUP BY ALL
  UNION ALL
  SELECT 'cpt_files', source, sum(n), count(*)
  FROM (SELECT 'shared' AS source, *, count(*) AS n FROM cpt_files GROUP BY ALL) GROUP BY ALL
)
SELECT table_name, source, CAST(total_rows AS BIGINT) AS total_rows, CAST(distinct_rows AS BIGINT) AS distinct_rows,
       CAST(total_rows - distinct_rows AS BIGINT) AS repeated_rows
FROM g
