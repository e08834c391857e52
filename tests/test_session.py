from tonearm.session import default_settings

TIMESTAMP_TYPE_CONF = "spark.sql.parquet.outputTimestampType"


def test_default_settings_apply_until_last_overlapping_context_exits(spark):
    session = spark.newSession()
    first, second = (
        default_settings(session, {TIMESTAMP_TYPE_CONF: "TIMESTAMP_MILLIS"})
        for _ in range(2)
    )
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert session.conf.get(TIMESTAMP_TYPE_CONF) == "TIMESTAMP_MILLIS"
    assert session.conf.get(TIMESTAMP_TYPE_CONF, None) is None


def test_default_settings_do_not_override_explicit_session_config(spark):
    session = spark.newSession()
    session.conf.set(TIMESTAMP_TYPE_CONF, "INT96")
    with default_settings(session, {TIMESTAMP_TYPE_CONF: "TIMESTAMP_MILLIS"}):
        assert session.conf.get(TIMESTAMP_TYPE_CONF) == "INT96"
    assert session.conf.get(TIMESTAMP_TYPE_CONF, None) == "INT96"
