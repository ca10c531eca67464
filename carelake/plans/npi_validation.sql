-- uses: registry_response_flatten, npi_snapshot
-- Providers of each hospital's latest extract up to 2024-12-31 checked against the snapshot.
WITH latest AS (
  SELECT datasource, max(landing_date) AS d FROM hosp_providers
  WHERE landing_date <= DATE '2024-12-31' GROUP BY datasource
), p AS (
  SELECT h.* FROM hosp_providers h JOIN latest l ON h.datasource = l.datasource AND h.landing_date = l.d
), j AS (
  SELECT p.providerid, p.firstname AS internal_firstname, p.lastname AS internal_lastname,
         p.specialization AS internal_specialization, p.deptid AS internal_deptid, p.npi AS internal_npi,
         p.datasource AS _source_system, s.*,
         upper(p.firstname) = upper(s.npi_first_name) AND upper(p.lastname) = upper(s.npi_last_name) AS name_match
  FROM p LEFT JOIN npi_snapshot s ON CAST(p.npi AS VARCHAR) = s.npi_id
)
SELECT *, CASE WHEN npi_found AND name_match THEN 'VALID'
               WHEN npi_found AND NOT name_match THEN 'NAME_MISMATCH'
               ELSE 'NPI_NOT_FOUND' END AS validation_status
FROM j
