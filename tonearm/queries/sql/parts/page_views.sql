-- Page views that have a user.
SELECT * FROM ${events} WHERE kind = 'page_view' AND userId IS NOT NULL
