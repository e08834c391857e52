-- Every message with every declared field that has the right JSON type.
SELECT
    *,
    CASE WHEN json_type(doc, 'ts') LIKE '%BIGINT'
        THEN try_cast(doc ->> 'ts' AS BIGINT) END AS ts,
    CASE WHEN json_type(doc, 'sessionId') LIKE '%BIGINT'
        THEN try_cast(doc ->> 'sessionId' AS BIGINT) END AS sessionId,
    CASE WHEN json_type(doc, 'itemInSession') LIKE '%BIGINT'
        THEN try_cast(doc ->> 'itemInSession' AS BIGINT) END AS itemInSession,
    CASE WHEN json_type(doc, 'userId') LIKE '%BIGINT'
        THEN try_cast(doc ->> 'userId' AS BIGINT) END AS userId,
    CASE WHEN json_type(doc, 'registration') LIKE '%BIGINT'
        THEN try_cast(doc ->> 'registration' AS BIGINT) END AS registration,
    CASE WHEN json_type(doc, 'status') LIKE '%BIGINT'
        THEN try_cast(doc ->> 'status' AS BIGINT) END AS status,
    CASE WHEN json_type(doc, 'lon') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN try_cast(doc ->> 'lon' AS DOUBLE) END AS lon,
    CASE WHEN json_type(doc, 'lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN try_cast(doc ->> 'lat' AS DOUBLE) END AS lat,
    CASE WHEN json_type(doc, 'duration') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN try_cast(doc ->> 'duration' AS DOUBLE) END AS duration,
    CASE WHEN json_type(doc, 'success') = 'BOOLEAN'
        THEN try_cast(doc ->> 'success' AS BOOLEAN) END AS success,
    doc ->> 'level' AS level,
    doc ->> 'city' AS city,
    doc ->> 'zip' AS zip,
    doc ->> 'state' AS state,
    doc ->> 'userAgent' AS userAgent,
    doc ->> 'lastName' AS lastName,
    doc ->> 'firstName' AS firstName,
    doc ->> 'gender' AS gender,
    doc ->> 'auth' AS auth,
    doc ->> 'artist' AS artist,
    doc ->> 'song' AS song,
    doc ->> 'page' AS page,
    doc ->> 'method' AS method
FROM ${messages}
