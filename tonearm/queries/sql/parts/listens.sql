-- Listens that have a user.
SELECT * FROM ${events} WHERE kind = 'listen' AND userId IS NOT NULL
