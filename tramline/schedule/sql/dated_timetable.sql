-- uses: dated_calls
SELECT * FROM dated_calls
