-- Login attempts, listens and page views that have a user.
SELECT * FROM ${events} WHERE kind <> 'status_change' AND userId IS NOT NULL
