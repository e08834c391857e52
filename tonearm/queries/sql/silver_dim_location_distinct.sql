SELECT city, state, zip, lon, lat FROM ${logins} GROUP BY ALL
