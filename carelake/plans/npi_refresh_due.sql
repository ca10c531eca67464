-- uses: registry_response_flatten
-- Provider NPIs whose last usable lookup up to 2024-12-31 is missing or over a day old.
WITH latest AS (
  SELECT datasource, max(landing_date) AS d FROM hosp_providers
  WHERE landing_date <= DATE '2024-12-31' GROUP BY datasource
), keys AS (
  SELECT DISTINCT h.npi FROM hosp_providers h JOIN latest l ON h.datasource = l.datasource AND h.landing_date = l.d
  WHERE h.npi IS NOT NULL AND h.npi <> 0
), usable AS (
  SELECT npi, max(CAST(fetched_at AT TIME ZONE 'UTC' AS DATE)) AS last_usable_day
  FROM registry_response_flatten
  WHERE outcome IN ('FOUND', 'NOT_FOUND') AND CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) <= DATE '2024-12-31'
  GROUP BY npi
)
SELECT k.npi, u.last_usable_day, CAST(date_diff('day', u.last_usable_day, DATE '2024-12-31') AS INTEGER) AS days_since
FROM keys k LEFT JOIN usable u ON k.npi = u.npi
WHERE u.last_usable_day IS NULL OR date_diff('day', u.last_usable_day, DATE '2024-12-31') > 1
