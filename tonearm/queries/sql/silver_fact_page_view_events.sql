SELECT ts, ts_ts, userId, sessionId, page, method, status, level FROM ${page_views}
