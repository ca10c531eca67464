-- uses: bronze_claims
-- Keys of raw fact tables arriving with conflicting content, and the columns that differ.
WITH t AS (SELECT DISTINCT * EXCLUDE (landing_date) FROM hosp_transactions),
e AS (SELECT DISTINCT * EXCLUDE (landing_date) FROM hosp_encounters),
c AS (SELECT DISTINCT * FROM bronze_claims WHERE claimid IS NOT NULL),
tk AS (
  SELECT 'hosp_transactions' AS table_name, datasource AS source, transactionid AS key_value, count(*) AS versions,
         min(CAST(epoch_ms(modifieddate) AS DATE)) AS first_modified, max(CAST(epoch_ms(modifieddate) AS DATE)) AS last_modified,
         list_filter([
           CASE WHEN count(DISTINCT amount) + max(CASE WHEN amount IS NULL THEN 1 ELSE 0 END) > 1 THEN 'amount' END,
           CASE WHEN count(DISTINCT amounttype) + max(CASE WHEN amounttype IS NULL THEN 1 ELSE 0 END) > 1 THEN 'amounttype' END,
           CASE WHEN count(DISTINCT claimid) + max(CASE WHEN claimid IS NULL THEN 1 ELSE 0 END) > 1 THEN 'claimid' END,
           CASE WHEN count(DISTINCT deptid) + max(CASE WHEN deptid IS NULL THEN 1 ELSE 0 END) > 1 THEN 'deptid' END,
           CASE WHEN count(DISTINCT encounterid) + max(CASE WHEN encounterid IS NULL THEN 1 ELSE 0 END) > 1 THEN 'encounterid' END,
           CASE WHEN count(DISTINCT icdcode) + max(CASE WHEN icdcode IS NULL THEN 1 ELSE 0 END) > 1 THEN 'icdcode' END,
           CASE WHEN count(DISTINCT insertdate) + max(CASE WHEN insertdate IS NULL THEN 1 ELSE 0 END) > 1 THEN 'insertdate' END,
           CASE WHEN count(DISTINCT lineofbusiness) + max(CASE WHEN lineofbusiness IS NULL THEN 1 ELSE 0 END) > 1 THEN 'lineofbusiness' END,
           CASE WHEN count(DISTINCT medicaidid) + max(CASE WHEN medicaidid IS NULL THEN 1 ELSE 0 END) > 1 THEN 'medicaidid' END,
           CASE WHEN count(DISTINCT medicareid) + max(CASE WHEN medicareid IS NULL THEN 1 ELSE 0 END) > 1 THEN 'medicareid' END,
           CASE WHEN count(DISTINCT paidamount) + max(CASE WHEN paidamount IS NULL THEN 1 ELSE 0 END) > 1 THEN 'paidamount' END,
           CASE WHEN count(DISTINCT paiddate) + max(CASE WHEN paiddate IS NULL THEN 1 ELSE 0 END) > 1 THEN 'paiddate' END,
           CASE WHEN count(DISTINCT patientid) + max(CASE WHEN patientid IS NULL THEN 1 ELSE 0 END) > 1 THEN 'patientid' END,
           CASE WHEN count(DISTINCT payorid) + max(CASE WHEN payorid IS NULL THEN 1 ELSE 0 END) > 1 THEN 'payorid' END,
           CASE WHEN count(DISTINCT procedurecode) + max(CASE WHEN procedurecode IS NULL THEN 1 ELSE 0 END) > 1 THEN 'procedurecode' END,
           CASE WHEN count(DISTINCT providerid) + max(CASE WHEN providerid IS NULL THEN 1 ELSE 0 END) > 1 THEN 'providerid' END,
           CASE WHEN count(DISTINCT servicedate) + max(CASE WHEN servicedate IS NULL THEN 1 ELSE 0 END) > 1 THEN 'servicedate' END,
           CASE WHEN count(DISTINCT visitdate) + max(CASE WHEN visitdate IS NULL THEN 1 ELSE 0 END) > 1 THEN 'visitdate' END,
           CASE WHEN count(DISTINCT visittype) + max(CASE WHEN visittype IS NULL THEN 1 ELSE 0 END) > 1 THEN 'visittype' END
         ], lambda x: x IS NOT NULL) AS changed_columns
  FROM t WHERE transactionid IS NOT NULL GROUP BY datasource, transactionid HAVING count(*) >= 2
), ek AS (
  SELECT 'hosp_encounters', datasource, encounterid, count(*),
         min(CAST(epoch_ms(modifieddate) AS DATE)), max(CAST(epoch_ms(modifieddate) AS DATE)),
         list_filter([
           CASE WHEN count(DISTINCT departmentid) + max(CASE WHEN departmentid IS NULL THEN 1 ELSE 0 END) > 1 THEN 'departmentid' END,
           CASE WHEN count(DISTINCT encounterdate) + max(CASE WHEN encounterdate IS NULL THEN 1 ELSE 0 END) > 1 THEN 'encounterdate' END,
           CASE WHEN count(DISTINCT encountertype) + max(CASE WHEN encountertype IS NULL THEN 1 ELSE 0 END) > 1 THEN 'encountertype' END,
           CASE WHEN count(DISTINCT inserteddate) + max(CASE WHEN inserteddate IS NULL THEN 1 ELSE 0 END) > 1 THEN 'inserteddate' END,
           CASE WHEN count(DISTINCT patientid) + max(CASE WHEN patientid IS NULL THEN 1 ELSE 0 END) > 1 THEN 'patientid' END,
           CASE WHEN count(DISTINCT procedurecode) + max(CASE WHEN procedurecode IS NULL THEN 1 ELSE 0 END) > 1 THEN 'procedurecode' END,
           CASE WHEN count(DISTINCT providerid) + max(CASE WHEN providerid IS NULL THEN 1 ELSE 0 END) > 1 THEN 'providerid' END
         ], lambda x: x IS NOT NULL)
  FROM e WHERE encounterid IS NOT NULL GROUP BY datasource, encounterid HAVING count(*) >= 2
), ck AS (
  SELECT 'claims', _source_system, claimid, count(*),
         min(CAST(modifieddate AS DATE)), max(CAST(modifieddate AS DATE)),
         list_filter([
           CASE WHEN count(DISTINCT claimamount) + max(CASE WHEN claimamount IS NULL THEN 1 ELSE 0 END) > 1 THEN 'claimamount' END,
           CASE WHEN count(DISTINCT claimdate) + max(CASE WHEN claimdate IS NULL THEN 1 ELSE 0 END) > 1 THEN 'claimdate' END,
           CASE WHEN count(DISTINCT claimstatus) + max(CASE WHEN claimstatus IS NULL THEN 1 ELSE 0 END) > 1 THEN 'claimstatus' END,
           CASE WHEN count(DISTINCT coinsurance) + max(CASE WHEN coinsurance IS NULL THEN 1 ELSE 0 END) > 1 THEN 'coinsurance' END,
           CASE WHEN count(DISTINCT copay) + max(CASE WHEN copay IS NULL THEN 1 ELSE 0 END) > 1 THEN 'copay' END,
           CASE WHEN count(DISTINCT deductible) + max(CASE WHEN deductible IS NULL THEN 1 ELSE 0 END) > 1 THEN 'deductible' END,
           CASE WHEN count(DISTINCT deptid) + max(CASE WHEN deptid IS NULL THEN 1 ELSE 0 END) > 1 THEN 'deptid' END,
           CASE WHEN count(DISTINCT encounterid) + max(CASE WHEN encounterid IS NULL THEN 1 ELSE 0 END) > 1 THEN 'encounterid' END,
           CASE WHEN count(DISTINCT insertdate) + max(CASE WHEN insertdate IS NULL THEN 1 ELSE 0 END) > 1 THEN 'insertdate' END,
           CASE WHEN count(DISTINCT paidamount) + max(CASE WHEN paidamount IS NULL THEN 1 ELSE 0 END) > 1 THEN 'paidamount' END,
           CASE WHEN count(DISTINCT patientid) + max(CASE WHEN patientid IS NULL THEN 1 ELSE 0 END) > 1 THEN 'patientid' END,
           CASE WHEN count(DISTINCT payorid) + max(CASE WHEN payorid IS NULL THEN 1 ELSE 0 END) > 1 THEN 'payorid' END,
           CASE WHEN count(DISTINCT payortype) + max(CASE WHEN payortype IS NULL THEN 1 ELSE 0 END) > 1 THEN 'payortype' END,
           CASE WHEN count(DISTINCT providerid) + max(CASE WHEN providerid IS NULL THEN 1 ELSE 0 END) > 1 THEN 'providerid' END,
           CASE WHEN count(DISTINCT servicedate) + max(CASE WHEN servicedate IS NULL THEN 1 ELSE 0 END) > 1 THEN 'servicedate' END,
           CASE WHEN count(DISTINCT transactionid) + max(CASE WHEN transactionid IS NULL THEN 1 ELSE 0 END) > 1 THEN 'transactionid' END
         ], lambda x: x IS NOT NULL)
  FROM c GROUP BY _source_system, claimid HAVING count(*) >= 2
)
SELECT * FROM tk UNION ALL SELECT * FROM ek UNION ALL SELECT * FROM ck
