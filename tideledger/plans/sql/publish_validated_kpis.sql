-- uses: clean_run
SELECT * EXCLUDE (step_no, failed) FROM clean_run
WHERE step_no IS NULL AND (SELECT sum(failed) FROM clean_run) = 0
