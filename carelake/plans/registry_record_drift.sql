-- uses: registry_response_flatten
-- How each NPI's registry record moved across snapshot days.
WITH daily AS (
  SELECT CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS dt, CAST(npi AS VARCHAR) AS npi_id,
         outcome = 'FOUND' AS npi_found,
         CASE WHEN outcome = 'FOUND' THEN first_name END AS npi_first_name,
         CASE WHEN outcome = 'FOUND' THEN last_name END AS npi_last_name,
         CASE WHEN outcome = 'FOUND' THEN last_updated END AS npi_last_updated,
         row_number() OVER (PARTITION BY CAST(fetched_at AT TIME ZONE 'UTC' AS DATE), npi
                            ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM registry_response_flatten
), s AS (
  SELECT *, lag(dt) OVER w AS previous_dt, lag(npi_found) OVER w AS pf, lag(npi_first_name) OVER w AS previous_first_name,
         lag(npi_last_name) OVER w AS previous_last_name, lag(npi_last_updated) OVER w AS previous_last_updated
  FROM daily WHERE rn = 1 WINDOW w AS (PARTITION BY npi_id ORDER BY dt)
), c AS (
  SELECT *, CASE WHEN previous_dt IS NULL THEN 'FIRST_SEEN'
                 WHEN npi_found IS DISTINCT FROM pf THEN 'FOUND_CHANGED'
                 WHEN npi_first_name IS DISTINCT FROM previous_first_name
                      OR npi_last_name IS DISTINCT FROM previous_last_name THEN 'NAME_CHANGED'
                 WHEN npi_last_updated IS DISTINCT FROM previous_last_updated THEN 'UPDATED' END AS change
  FROM s
)
SELECT npi_id, dt, change, previous_dt, previous_first_name, npi_first_name, previous_last_name, npi_last_name,
       previous_last_updated, npi_last_updated
FROM c WHERE change IS NOT NULL
