-- uses: registry_response_flatten
-- Snapshot of 2024-12-31 labelled against the latest earlier fetch day.
WITH daily AS (
  SELECT CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS dt, CAST(npi AS VARCHAR) AS npi_id,
         outcome = 'FOUND' AS npi_found,
         CASE WHEN outcome = 'FOUND' THEN first_name END AS npi_first_name,
         CASE WHEN outcome = 'FOUND' THEN last_name END AS npi_last_name,
         CASE WHEN outcome = 'FOUND' THEN organization_name END AS npi_organization_name,
         CASE WHEN outcome = 'FOUND' THEN position END AS npi_position,
         CASE WHEN outcome = 'FOUND' THEN last_updated END AS npi_last_updated,
         CASE WHEN outcome = 'FOUND' THEN enumeration_type END AS enumeration_type,
         CASE WHEN outcome = 'FOUND' THEN strftime(fetched_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') END
           AS refreshed_at,
         row_number() OVER (PARTITION BY CAST(fetched_at AT TIME ZONE 'UTC' AS DATE), npi
                            ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM registry_response_flatten
), snaps AS (SELECT * EXCLUDE rn FROM daily WHERE rn = 1),
prev_day AS (SELECT max(dt) AS d FROM snaps WHERE dt < DATE '2024-12-31'),
cur AS (SELECT * FROM snaps WHERE dt = DATE '2024-12-31'),
prev AS (SELECT s.* FROM snaps s JOIN prev_day p ON s.dt = p.d)
SELECT cur.npi_id, cur.npi_found, cur.npi_first_name, cur.npi_last_name, cur.npi_organization_name,
       cur.npi_position, cur.npi_last_updated, cur.enumeration_type, cur.refreshed_at,
       CASE WHEN prev.npi_id IS NULL THEN 'NEW'
            WHEN cur.npi_last_updated IS NOT NULL AND prev.npi_last_updated IS NOT NULL
                 AND cur.npi_last_updated <> prev.npi_last_updated THEN 'UPDATED'
            ELSE 'UNCHANGED' END AS change_type
FROM cur LEFT JOIN prev ON cur.npi_id = prev.npi_id
