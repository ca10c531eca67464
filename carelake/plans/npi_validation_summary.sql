-- uses: registry_response_flatten, npi_snapshot, npi_validation
-- Validation outcomes per hospital and status.
WITH c AS (
  SELECT _source_system, validation_status, count(*) AS provider_rows,
         count(DISTINCT providerid) AS distinct_providers
  FROM npi_validation GROUP BY ALL
)
SELECT *, provider_rows * 1.0 / sum(provider_rows) OVER (PARTITION BY _source_system) AS share FROM c
