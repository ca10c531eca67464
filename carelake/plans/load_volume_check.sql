-- Audited loads far from the mean of the table's previous seven loads.
WITH d AS (SELECT DISTINCT * FROM load_audit), w AS (
  SELECT *, count(*) OVER p AS n, avg(record_count) OVER p AS baseline FROM d
  WINDOW p AS (PARTITION BY data_source, tablename ORDER BY load_timestamp, record_count
               ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT data_source, tablename, load_timestamp, record_count, baseline,
       CASE WHEN baseline = 0 THEN NULL ELSE record_count / baseline END AS ratio,
       CASE WHEN baseline = 0 THEN true ELSE record_count / baseline < 0.5 OR record_count / baseline > 2.0 END
         AS flagged
FROM w WHERE n >= 7
