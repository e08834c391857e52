-- Every version of a user's attributes: a change of plan or name adds a row.
SELECT DISTINCT userId, firstName, lastName, gender, level, registration
FROM {auth_events}
WHERE userId IS NOT NULL
