-- uses: watermark_lookup
-- One status row per active ingest entry with the extracted row count.
WITH cfg AS (
  SELECT datasource, tablename, lower(trim(loadtype)) AS load_type, watermark FROM ingest_config WHERE is_active = '1'
), src AS (
  SELECT datasource, 'departments' AS tablename, landing_date, NULL::BIGINT AS modifieddate FROM hosp_departments
  UNION ALL SELECT datasource, 'providers', landing_date, NULL FROM hosp_providers
  UNION ALL SELECT datasource, 'encounters', landing_date, modifieddate FROM hosp_encounters
  UNION ALL SELECT datasource, 'transactions', landing_date, modifieddate FROM hosp_transactions
  UNION ALL SELECT 'hospital_a', 'patients', landing_date, modifieddate FROM patients_a
  UNION ALL SELECT 'hospital_b', 'patients', landing_date, modifieddate FROM patients_b
), has AS (SELECT DISTINCT datasource, tablename FROM src),
latest AS (SELECT datasource, tablename, max(landing_date) AS d FROM src GROUP BY ALL),
full_counts AS (
  SELECT s.datasource, s.tablename, count(*) AS n FROM src s
  JOIN latest l ON l.datasource = s.datasource AND l.tablename = s.tablename AND s.landing_date = l.d GROUP BY ALL
), incr_counts AS (
  SELECT w.datasource, w.tablename, count(s.tablename) AS n FROM watermark_lookup w
  LEFT JOIN src s ON s.datasource = w.datasource AND s.tablename = w.tablename
   AND s.modifieddate IS NOT NULL AND epoch_ms(s.modifieddate) > CAST(w.watermark_ts - INTERVAL 1 DAY AS TIMESTAMP)
  GROUP BY ALL
), st AS (
  SELECT c.datasource, c.tablename, c.load_type,
    CASE WHEN c.load_type NOT IN ('full', 'incremental') THEN NULL
         WHEN h.tablename IS NULL THEN NULL
         WHEN c.load_type = 'full' THEN f.n
         WHEN c.watermark IS NULL OR lower(trim(c.watermark)) <> 'modifieddate' THEN NULL
         ELSE coalesce(i.n, 0) END AS record_count,
    h.tablename IS NOT NULL AS exists_
  FROM cfg c
  LEFT JOIN has h ON h.datasource = c.datasource AND h.tablename = c.tablename
  LEFT JOIN full_counts f ON f.datasource = c.datasource AND f.tablename = c.tablename
  LEFT JOIN incr_counts i ON i.datasource = c.datasource AND i.tablename = c.tablename
)
SELECT datasource, tablename, load_type, CASE WHEN record_count IS NULL THEN 'FAILED' ELSE 'SUCCESS' END AS status,
       record_count
FROM st
