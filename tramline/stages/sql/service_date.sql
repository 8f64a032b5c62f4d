-- uses: observations
SELECT timestamp, service_date FROM observations
