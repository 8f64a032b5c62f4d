-- uses: message_verdicts
SELECT * FROM message_verdicts
