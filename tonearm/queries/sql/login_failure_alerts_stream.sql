WITH failed AS (SELECT DISTINCT userId, ts FROM ${logins} WHERE NOT success)
SELECT userId, failed.ts, count(*) AS failures
FROM failed JOIN failed AS earlier USING (userId)
WHERE failed.ts::HUGEINT - earlier.ts BETWEEN 0 AND 600000
GROUP BY ALL
HAVING failures >= 5
