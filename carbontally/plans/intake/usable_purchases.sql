-- uses: timed_purchases, offices
SELECT * FROM timed_purchases WHERE site IN (SELECT site FROM offices) AND status = 'ok' AND id_materielinfo IS NOT NULL
