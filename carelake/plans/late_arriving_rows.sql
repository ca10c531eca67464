-- Rows landing more than three days after modification, per table, source and landing month.
WITH r AS (
  SELECT 'hosp_transactions' AS table_name, datasource AS source, landing_date, modifieddate FROM hosp_transactions
  UNION ALL SELECT 'hosp_encounters', datasource, landing_date, modifieddate FROM hosp_encounters
  UNION ALL SELECT 'patients_a', 'hospital_a', landing_date, modifieddate FROM patients_a
  UNION ALL SELECT 'patients_b', 'hospital_b', landing_date, modifieddate FROM patients_b
), l AS (
  SELECT table_name, source, strftime(landing_date, '%Y-%m') AS landing_month,
         date_diff('day', CAST(epoch_ms(modifieddate) AS DATE), landing_date) AS lag_days
  FROM r WHERE modifieddate IS NOT NULL
)
SELECT table_name, source, landing_month, count(*) AS total_rows, count(*) FILTER (WHERE lag_days > 3) AS late_rows,
       CAST(max(lag_days) AS INTEGER) AS max_lag_days
FROM l GROUP BY ALL
