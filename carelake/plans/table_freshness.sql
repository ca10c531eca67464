-- Latest successful load and staleness of every active table at 2025-01-01 00:00 UTC.
WITH t AS (SELECT DISTINCT datasource, tablename FROM ingest_config WHERE is_active = '1'),
a AS (
  SELECT * FROM load_audit WHERE status = 'SUCCESS' AND load_timestamp <= TIMESTAMPTZ '2025-01-01 00:00:00+00'
), s AS (
  SELECT data_source, tablename, max(load_timestamp) AS last_load,
         count(DISTINCT load_timestamp) FILTER (WHERE load_timestamp > TIMESTAMPTZ '2024-12-02 00:00:00+00') AS n
  FROM a GROUP BY ALL
)
SELECT t.datasource, t.tablename, s.last_load,
       epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00') / 3600000000.0 - epoch_us(s.last_load) / 3600000000.0
         AS hours_since,
       coalesce(s.n, 0) AS loads_30d,
       s.last_load IS NULL OR (epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_us(s.last_load)) / 3600000000.0 > 36
         AS stale
FROM t LEFT JOIN s ON s.data_source = t.datasource AND s.tablename = t.tablename
