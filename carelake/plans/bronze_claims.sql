-- Distinct claim rows tagged with the hospital of their file path.
SELECT DISTINCT claimid, transactionid, patientid, encounterid, providerid, deptid, servicedate,
       claimdate, payorid, claimamount, paidamount, claimstatus, payortype, deductible,
       coinsurance, copay, insertdate, modifieddate,
       CASE WHEN contains(source_file, 'hospital1') THEN 'hospital_a' ELSE 'hospital_b' END
         AS _source_system
FROM claim_files
