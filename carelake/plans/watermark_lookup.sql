-- Latest audited load per active incremental table, else 1900-01-01.
WITH t AS (
  SELECT DISTINCT datasource, tablename FROM ingest_config
  WHERE is_active = '1' AND lower(trim(loadtype)) = 'incremental'
), a AS (
  SELECT data_source, tablename, max(load_timestamp) AS m FROM load_audit GROUP BY ALL
)
SELECT t.datasource, t.tablename,
       coalesce(a.m, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS watermark_ts, a.m IS NOT NULL AS has_history
FROM t LEFT JOIN a ON a.data_source = t.datasource AND a.tablename = t.tablename
