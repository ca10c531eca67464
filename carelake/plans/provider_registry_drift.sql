-- Changes of registry names and taxonomy of the hospitals' current providers.
WITH providers AS (
  SELECT DISTINCT p.providerid, p.datasource, p.npi FROM hosp_providers p
  JOIN (SELECT datasource, max(landing_date) AS day FROM hosp_providers GROUP BY ALL) d
    ON p.datasource = d.datasource AND p.landing_date = d.day
), daily AS (
  SELECT npi, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS day, http_status,
         CASE WHEN body <> '' AND json_valid(body) THEN body END AS doc
  FROM npi_monthly_responses
  QUALIFY row_number() OVER (PARTITION BY npi, day ORDER BY fetched_at DESC, response_id DESC) = 1
), found AS (
  SELECT npi, day, json_extract(doc, '$.results[0].basic') AS b,
         json_extract_string(doc, '$.results[0].enumeration_type') AS et,
         json_extract_string(doc, '$.results[0].taxonomies[0].desc') AS taxonomy
  FROM daily
  WHERE http_status = 200 AND TRY_CAST(json_extract(doc, '$.result_count') AS INTEGER) > 0
    AND json_array_length(doc, '$.results') > 0
), known AS (
  SELECT npi, day, 'first_name' AS attribute, CASE WHEN et = 'NPI-1' THEN json_extract_string(b, '$.first_name')
    ELSE json_extract_string(b, '$.authorized_official_first_name') END AS v FROM found
  UNION ALL SELECT npi, day, 'last_name', CASE WHEN et = 'NPI-1' THEN json_extract_string(b, '$.last_name')
    ELSE json_extract_string(b, '$.authorized_official_last_name') END FROM found
  UNION ALL SELECT npi, day, 'organization_name',
    CASE WHEN coalesce(et, '') <> 'NPI-1' THEN json_extract_string(b, '$.organization_name') END FROM found
  UNION ALL SELECT npi, day, 'taxonomy', taxonomy FROM found
), changes AS (
  SELECT *, lag(v) OVER (PARTITION BY npi, attribute ORDER BY day) AS old FROM known WHERE v IS NOT NULL
)
SELECT p.providerid, p.datasource AS _source_system, p.npi, c.attribute, c.day AS snapshot_date, c.old AS old_value, c.v AS new_value
FROM changes c JOIN providers p ON p.npi = c.npi
WHERE upper(c.old) <> upper(c.v)
