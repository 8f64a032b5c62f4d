-- uses: observations
SELECT timestamp, strftime(event_time, '%Y-%m-%d') AS service_date FROM observations
