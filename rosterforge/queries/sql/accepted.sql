-- uses: judged
SELECT * FROM judged WHERE outcome = 'ACCEPTED'
