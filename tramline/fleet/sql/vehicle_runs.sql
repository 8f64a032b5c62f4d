-- uses: runs
SELECT * FROM runs
