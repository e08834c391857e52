SELECT ts, ts_ts, userId, sessionId, level, success FROM ${logins}
