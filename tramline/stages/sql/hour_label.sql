-- uses: observations
SELECT timestamp, strftime(event_time, '%H') AS service_hour FROM observations
