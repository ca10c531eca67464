-- Distinct procedure-code rows, unchanged text.
SELECT DISTINCT procedure_code_category, cpt_codes, procedure_code_descriptions, code_status
FROM cpt_files
