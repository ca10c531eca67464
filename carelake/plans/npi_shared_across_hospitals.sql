-- uses: silver_providers
-- NPIs held by current providers of both hospitals.
WITH cur AS (
  SELECT * FROM silver_providers WHERE is_current AND npi IS NOT NULL AND npi <> '0'
), pairs AS (
  SELECT npi, provider_id, _source_system,
         bool_or(first_name IS NULL OR last_name IS NULL) AS null_name,
         min(upper(trim(first_name))) AS f_min, max(upper(trim(first_name))) AS f_max,
         min(upper(trim(last_name))) AS l_min, max(upper(trim(last_name))) AS l_max
  FROM cur GROUP BY ALL
)
SELECT npi, count(*) AS provider_count, list_sort(list(provider_id)) AS provider_ids,
       coalesce(NOT bool_or(null_name) AND min(f_min) = max(f_max) AND min(l_min) = max(l_max), false)
         AS names_agree
FROM pairs GROUP BY npi
HAVING count(DISTINCT _source_system) FILTER (WHERE _source_system = 'hospital_a') = 1
   AND count(DISTINCT _source_system) FILTER (WHERE _source_system = 'hospital_b') = 1
