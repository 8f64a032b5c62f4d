-- uses: observations
SELECT timestamp, service_hour FROM observations
