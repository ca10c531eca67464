-- Type-2 provider history: one batch per landing day, a version per changed fingerprint.
WITH c AS (
  SELECT CASE datasource WHEN 'hospital_a' THEN replace(providerid, 'H1', 'HA')
                         WHEN 'hospital_b' THEN replace(providerid, 'H2', 'HB') END AS provider_id,
         providerid AS src_provider_id,
         (CASE datasource WHEN 'hospital_a' THEN 'HA-' WHEN 'hospital_b' THEN 'HB-' END) || deptid AS dept_id,
         CAST(npi AS VARCHAR) AS npi, firstname AS first_name, lastname AS last_name, specialization,
         datasource AS _source_system, landing_date,
         datasource AS r1, providerid AS r2, firstname AS r3, lastname AS r4, specialization AS r5,
         deptid AS r6, npi AS r7
  FROM hosp_providers
), one AS (
  SELECT * EXCLUDE rn FROM (
    SELECT *, row_number() OVER (PARTITION BY provider_id, _source_system, landing_date
      ORDER BY r1 NULLS LAST, r2 NULLS LAST, r3 NULLS LAST, r4 NULLS LAST, r5 NULLS LAST,
               r6 NULLS LAST, r7 NULLS LAST) AS rn FROM c) WHERE rn = 1
), h AS (
  SELECT *, sha256(coalesce(dept_id, '') || '|' || coalesce(npi, '') || '|' || coalesce(first_name, '')
           || '|' || coalesce(last_name, '') || '|' || coalesce(specialization, '')) AS _row_hash,
         CAST(landing_date AS TIMESTAMP) AS bt
  FROM one
), opened AS (
  SELECT * EXCLUDE prev FROM (
    SELECT *, lag(_row_hash) OVER (PARTITION BY provider_id, _source_system ORDER BY bt) AS prev FROM h)
  WHERE prev IS NULL OR prev <> _row_hash
)
SELECT sha256(_source_system || '|' || provider_id || '|' || strftime(bt, '%Y-%m-%d %H:%M:%S')) AS provider_sk,
       provider_id, src_provider_id, dept_id, npi, first_name, last_name, specialization, _source_system,
       _row_hash,
       (dept_id IS NULL OR npi IS NULL OR first_name IS NULL OR last_name IS NULL OR specialization IS NULL)
         AS _is_quarantined,
       lead(bt) OVER (PARTITION BY provider_id, _source_system ORDER BY bt) IS NULL AS is_current,
       bt AS effective_from,
       lead(bt) OVER (PARTITION BY provider_id, _source_system ORDER BY bt) AS effective_to
FROM opened
