-- uses: silver_transactions
-- After the resumed run, silver transactions equal one uninterrupted load.
SELECT * FROM silver_transactions
