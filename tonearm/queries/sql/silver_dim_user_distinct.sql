SELECT userId, firstName, lastName, gender, level, registration FROM ${logins} GROUP BY ALL
