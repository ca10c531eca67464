-- uses: registry_response_flatten
-- Snapshot of 2024-12-31: the day's latest fetch of each NPI.
SELECT CAST(npi AS VARCHAR) AS npi_id, outcome = 'FOUND' AS npi_found,
  CASE WHEN outcome = 'FOUND' THEN first_name END AS npi_first_name,
  CASE WHEN outcome = 'FOUND' THEN last_name END AS npi_last_name,
  CASE WHEN outcome = 'FOUND' THEN organization_name END AS npi_organization_name,
  CASE WHEN outcome = 'FOUND' THEN position END AS npi_position,
  CASE WHEN outcome = 'FOUND' THEN last_updated END AS npi_last_updated,
  CASE WHEN outcome = 'FOUND' THEN enumeration_type END AS enumeration_type,
  CASE WHEN outcome = 'FOUND' THEN strftime(fetched_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') END AS refreshed_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY npi ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM registry_response_flatten
  WHERE CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) = DATE '2024-12-31'
) WHERE rn = 1
