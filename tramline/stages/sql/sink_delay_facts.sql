-- uses: observations
SELECT service_date, count(*) AS facts FROM observations GROUP BY 1
