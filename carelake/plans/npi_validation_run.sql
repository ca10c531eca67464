-- uses: registry_response_flatten, npi_snapshot, npi_validation, npi_change_detection
-- Rows written by the registry job for 2024-12-31, per dataset.
SELECT 'npi_snapshot' AS dataset, DATE '2024-12-31' AS dt, count(*) AS row_count FROM npi_snapshot
UNION ALL SELECT 'npi_validation', DATE '2024-12-31', count(*) FROM npi_validation
UNION ALL SELECT 'npi_change_detection', DATE '2024-12-31', count(*) FROM npi_change_detection
