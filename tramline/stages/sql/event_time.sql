-- uses: observations
SELECT timestamp, event_time FROM observations
