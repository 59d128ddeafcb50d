"""Users master upsert and the validating load's idempotent appends.

Every id, name and address is made up for the tests.
"""

from __future__ import annotations

import glob
from likelens.plans.users import merge_user_updates
from tests.builders import  uid, users_df


def test_upsert_inserts_updates_and_is_idempotent(spark):
    table = "users_master_test"
    first = users_df(spark, [(uid(1), "ANA", "a@example.com", "", "active"),
                             (uid(2), "Bo", "b@example.com", "", "active")])
    merge_user_updates(first, table)
    raw = users_df(spark, [(uid(1), " Ana ", "a@example.com", "", " Active"),
                           (uid(3), "Cy", "c@example.com", "", "archived"),
                           (uid(3), None, "c@example.com", "", "archived"),
                           ("not-a-uuid", "Dee", "d@example.com", "", "active")])
    changes = {r.id: (r.change, r.name, r.status) for r in merge_user_updates(raw, table).collect()}
    assert changes == {uid(1): ("updated", "Ana", "active"), uid(2): ("unchanged", "Bo", "active"),
                       uid(3): ("inserted", "Cy", "archived")}
    again = {r.id: r.change for r in merge_user_updates(raw, table).collect()}
    assert set(again.values()) == {"unchanged"}
    assert spark.table(table).count() == 3
    refused = spark.table(f"{table}_refused").select("id", "name", "reason").collect()
    assert [tuple(r) for r in refused] == [("not-a-uuid", "Dee", "malformed id")]
