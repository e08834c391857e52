-- Login attempts that have a user.
SELECT * FROM ${events} WHERE kind = 'auth' AND userId IS NOT NULL
