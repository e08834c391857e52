"""Test that duplicate listen detection is exact on edge cases and avoids shuffling full rows."""

import math
import re

import pytest
from pyspark.sql.functions import xxhash64

from tests.builders import events
from tests.compare import get_final_plan, collect_sorted_rows
from tonearm.plans import table_audits
from tonearm.queries.audits import silver_integrity_audit
from tonearm.schemas import AUTH, LISTEN, PAGE_VIEW


def test_audit_avoids_shuffling_listen_text_columns_and_broadcasting(spark, folders):
    plan = get_final_plan(silver_integrity_audit(spark, folders["small"]))
    (listen_shuffle,) = [
        keys for keys in re.findall("hashpartitioning.*", plan) if " ts#" in keys
    ]
    assert not re.search("song|artist|userAgent|city|Name", listen_shuffle)
    assert "Broadcast" not in plan


def test_duplicate_listens_must_match_on_all_columns(spark):
    # Synthetic listen events.
    duplicates = [
        *[(1, None, None, None, None, None, None)] * 3,
        *[(1, "a", "b", zero, "c", "d", zero) for zero in (0.0, -0.0)],
        *[(1, "a", "b", nan, "c", "d", nan) for nan in (math.nan, -math.nan)],
    ]
    distinct = [
        (1, "a", None, None, None, None, None),
        (1, None, "a", None, None, None, None),
        (1, "", None, None, None, None, None),
        (1, None, None, None, "a", None, None),
        (1, None, None, None, None, "a", None),
        (2, None, None, None, None, None, None),
    ]
    anonymous = [(None, "a", "b", 1.0, "c", "d", 1.0)] * 2
    columns = "userId song artist duration city userAgent lon"
    listens = events(spark, LISTEN, columns, *duplicates, *distinct, *anonymous)
    logins = events(spark, AUTH, "userId", (2,), (2,), (None,))
    assert collect_sorted_rows(
        table_audits.integrity_audit(logins, listens, events(spark, PAGE_VIEW))
    ) == [
        ("listen_repeated", 13, 4),
        ("listen_unknown_location", 13, 5),
        ("listen_unknown_user", 13, 12),
        ("location_conflict", 1, 0),
        ("page_view_unknown_user", 0, 0),
        ("song_conflict", 5, 1),
        ("user_conflict", 1, 0),
    ]


@pytest.mark.parametrize("column", ["song", "userAgent"])
def test_hash_collisions_do_not_cause_false_duplicates(spark, monkeypatch, column):
    monkeypatch.setattr(table_audits, "_hash", lambda columns: xxhash64(*columns) % 2)
    listens = events(
        spark, LISTEN, f"userId {column}", *[(1, text) for text in "aabcde"]
    )
    report = table_audits.integrity_audit(
        events(spark, AUTH), listens, events(spark, PAGE_VIEW)
    )
    assert ("listen_repeated", 6, 1) in collect_sorted_rows(report)
