"""Account groups through chains of shared names and phone numbers."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from conftest import data_dir
from tallyspark.plans.accounts import customer_account_groups
from tallyspark.sources.tables import CUSTOMERS, load_tables


def _model(rows):
    """Joins the groups of each value's accounts one after another."""
    group = {c: c for c, _, _ in rows}
    holders = {}
    for c, *values in rows:
        for kind, value in enumerate(values):
            if value and value.strip():
                holders.setdefault((kind, value.strip().lower()), []).append(c)
    for accounts in holders.values():
        joined = {group[c] for c in accounts}
        group = {c: min(joined) if g in joined else g for c, g in group.items()}
    sizes = Counter(group.values())
    return sorted((c, g, sizes[g]) for c, g in group.items())


def _made_up_accounts():
    """A chain of 40 links, a number that 300 accounts share, and values that link nothing."""
    rng = random.Random(8)
    chain = [(f"CH{i:03}", f"Chain {i // 2}", f"+{(i + 1) // 2}") for i in range(40)]
    common = [(f"CO{i:03}", f"Common {i}", " 555 ") for i in range(300)]
    odd = [("É1", "ÉCOLE ", None), ("É2", " école", ""), ("É3", "ecole", "  "), ("Z1", "", None), ("Z2", " ", None),
           ("Z3", "a  b", "x"), ("Z4", "A b", "y")]
    rows = chain + common + odd
    rng.shuffle(rows)
    return rows


def _groups(spark, rows):
    table = [tuple({"customer_id": c, "company_name": name, "phone": phone}.get(f.name) for f in CUSTOMERS) for c, name, phone in rows]
    return sorted(map(tuple, customer_account_groups(spark.createDataFrame(table, CUSTOMERS)).collect()))


def test_long_chains_and_common_values(spark):
    rows = _made_up_accounts()
    groups = _groups(spark, rows)
    assert groups == _model(rows)
    assert ("CH039", "CH000", 40) in groups and ("CO299", "CO000", 300) in groups


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_stored_accounts(spark, folder):
    customers = load_tables(spark, data_dir(folder)).customers
    rows = [(r["customer_id"], r["company_name"], r["phone"]) for r in customers.collect()]
    assert sorted(map(tuple, customer_account_groups(customers).collect())) == _model(rows)
    assert customer_account_groups(customers.limit(0)).count() == 0
