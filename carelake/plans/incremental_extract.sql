-- uses: watermark_lookup
-- Transaction rows modified after each hospital's watermark minus one day.
SELECT h.* FROM hosp_transactions h
JOIN watermark_lookup w ON w.datasource = h.datasource AND w.tablename = 'transactions'
WHERE h.modifieddate IS NOT NULL AND epoch_ms(h.modifieddate) > CAST(w.watermark_ts - INTERVAL 1 DAY AS TIMESTAMP)
