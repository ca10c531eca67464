-- Every saved registry response as typed fields with its outcome.
WITH v AS (
  SELECT *, CASE WHEN body IS NOT NULL AND body <> '' AND json_valid(body) THEN body END AS doc FROM npi_responses
), o AS (
  SELECT *,
    CASE WHEN http_status IS NULL THEN 'TIMEOUT'
         WHEN http_status <> 200 THEN 'HTTP_ERROR'
         WHEN doc IS NULL THEN 'MALFORMED'
         WHEN TRY_CAST(json_extract(doc, '$.result_count') AS INTEGER) IS NULL
              OR TRY_CAST(json_extract(doc, '$.result_count') AS INTEGER) <= 0
              OR coalesce(json_array_length(doc, '$.results'), 0) < 1 THEN 'NOT_FOUND'
         ELSE 'FOUND' END AS outcome
  FROM v
), f AS (
  SELECT *, json_extract_string(doc, '$.results[0].enumeration_type') AS et,
         json_extract(doc, '$.results[0].basic') AS b,
         json_extract(doc, '$.results[0].taxonomies') AS tx
  FROM o
)
SELECT response_id, npi, fetched_at, outcome,
  CASE WHEN outcome = 'FOUND' THEN et END AS enumeration_type,
  CASE WHEN outcome = 'FOUND' THEN CASE WHEN et = 'NPI-1' THEN json_extract_string(b, '$.first_name')
       ELSE json_extract_string(b, '$.authorized_official_first_name') END END AS first_name,
  CASE WHEN outcome = 'FOUND' THEN CASE WHEN et = 'NPI-1' THEN json_extract_string(b, '$.last_name')
       ELSE json_extract_string(b, '$.authorized_official_last_name') END END AS last_name,
  CASE WHEN outcome = 'FOUND' AND coalesce(et, '') <> 'NPI-1'
       THEN json_extract_string(b, '$.organization_name') END AS organization_name,
  CASE WHEN outcome = 'FOUND' THEN CASE WHEN et = 'NPI-1' THEN json_extract_string(tx, '$[0].desc')
       ELSE json_extract_string(b, '$.authorized_official_title_or_position') END END AS position,
  CASE WHEN outcome = 'FOUND' THEN json_extract_string(b, '$.last_updated') END AS last_updated,
  CASE WHEN outcome = 'FOUND' THEN CAST(coalesce(json_array_length(tx), 0) AS INTEGER) END AS taxonomy_count
FROM f
