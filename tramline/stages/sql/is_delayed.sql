-- uses: facts
SELECT delay_seconds, is_delayed FROM facts
