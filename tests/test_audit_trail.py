"""Field-by-field change history of any table."""

from __future__ import annotations

import datetime as dt

import pytest

from claimguard.operators.audit_trail import AUDIT_FIELD_HISTORY_SQL, field_history
from claimguard.sources.tables import load_tables
from conftest import data_dir
from fixtures import tables
from oracle import assert_same_rows


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_field_history_matches_sql(spark, table_set):
    folder = data_dir(table_set)
    assert assert_same_rows(field_history(load_tables(spark, folder).audit_log), AUDIT_FIELD_HISTORY_SQL, folder)


def test_fields_of_any_table_and_gaps_in_the_trail(spark):
    # Made-up change records, some of them broken.
    day = lambda n: dt.datetime(2024, 1, n)
    log = tables(spark, audit=[
        (1, "policies", 7, "INSERT", None, '{"premium": 12.50, "tags": ["a", 1.0]}', "ann", day(1)),
        (2, "policies", 7, "UPDATE", '{"premium": 12.5}', '{"premium": "12.50"}', "ann", day(2)),
        (3, "policies", 7, "UPDATE", '{"premium": 1e3, "tags": null}', '{"premium": 0.00}', "bob", day(4)),
        (4, "policies", 7, "UPDATE", '{"premium": "12.50"}', "[1, 2]", "bob", day(3)),
        (5, "customers", 7, "DELETE", '{"premium": 1, "a b.c": {"x": true}}', "not json", "bob", day(5)),
        (6, "customers", 7, "DELETE", None, None, "bob", day(6))]).audit_log
    got = {(r["log_id"], r["field"]): (r["old_value"], r["new_value"], r["unlogged"])
           for r in field_history(log).collect()}
    assert got == {
        (1, "premium"): (None, "12.5", False), (1, "tags"): (None, '["a",1]', False),
        (2, "premium"): ("12.5", "12.50", False), (4, "premium"): ("12.50", None, False),
        (3, "premium"): ("1000", "0", True), (3, "tags"): (None, None, True),
        (5, "premium"): ("1", None, False), (5, "a b.c"): ('{"x":true}', None, False)}
