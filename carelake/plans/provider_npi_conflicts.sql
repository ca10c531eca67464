-- uses: silver_providers
-- Current providers with a missing, malformed or conflicting NPI.
WITH cur AS (
  SELECT provider_id, _source_system, npi, upper(trim(first_name)) AS f, upper(trim(last_name)) AS l
  FROM silver_providers WHERE is_current
)
SELECT provider_id, _source_system, npi, 'MISSING' AS problem FROM cur WHERE npi IS NULL OR npi = '0'
UNION ALL
SELECT provider_id, _source_system, npi, 'MALFORMED' FROM cur
WHERE npi IS NOT NULL AND npi <> '0' AND NOT regexp_full_match(npi, '[0-9]{10}')
UNION ALL
SELECT a.provider_id, a._source_system, a.npi, 'NAME_CONFLICT' FROM cur a
WHERE EXISTS (
  SELECT 1 FROM cur b
  WHERE b.npi = a.npi AND NOT (b.provider_id = a.provider_id AND b._source_system = a._source_system)
    AND (a.f IS NULL OR a.l IS NULL OR b.f IS NULL OR b.l IS NULL OR a.f <> b.f OR a.l <> b.l))
