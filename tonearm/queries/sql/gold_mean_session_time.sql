SELECT userId, avg(success::INT) AS avg_session_time FROM ${logins} GROUP BY ALL
