-- uses: facts
SELECT delay_seconds, delay_status FROM facts
