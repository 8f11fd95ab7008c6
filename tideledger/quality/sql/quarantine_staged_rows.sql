-- uses: screened_records
SELECT * FROM screened_records WHERE reasons <> ''
