SELECT users.level, count(*) AS user_count
FROM ${listens} JOIN ${silver_dim_user} AS users USING (userId)
GROUP BY ALL
