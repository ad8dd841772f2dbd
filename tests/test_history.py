"""Who sees which rows of the custody history, and what the filters leave of them."""

import pytest

from custodia.operators import history
from ledger_cases import T0, item_row, ledger_row, tables


@pytest.fixture(scope="module")
def rows(spark):
    ledger = [ledger_row(id=i, item_id=item, user_id=user, action=action, created_at=T0, status="active", qty=1)
              for i, item, user, action in [(1, 1, 3, "borrow"), (2, 1, 4, "take"), (3, 2, 3, "take"), (4, 2, 2, "borrow")]]
    return history.ledger_history(tables(spark, [item_row(1, 5, description="Torque wrench"), item_row(2, 5, description="Probe 50%")], ledger))


def ids(found):
    return sorted(r.id for r in found.collect())


@pytest.mark.parametrize("viewer, role, chosen, want", [
    (3, "employee", None, [1, 3]), (3, "employee", 4, [1, 3]), (3, None, 4, [1, 3]), (2, "manager", None, [1, 2, 3, 4]),
    (2, "manager", 4, [2]), (1, "admin", 3, [1, 3]), (1, "admin", 99, [])])
def test_employees_only_see_their_own_rows(rows, viewer, role, chosen, want):
    assert ids(history.scope_history(rows, viewer, role, chosen)) == want


@pytest.mark.parametrize("filters, want", [
    ({}, [1, 2, 3, 4]), ({"item_id": 2}, [3, 4]), ({"search": "TORQUE"}, [1, 2]), ({"search": "e%5"}, [3, 4]), ({"search": "\\%"}, [3, 4]),
    ({"search": ""}, [1, 2, 3, 4]), ({"action": "take"}, [2, 3]), ({"item_id": 1, "search": "wrench", "action": "take"}, [2]), ({"action": "Take"}, [])])
def test_filters_are_joined_by_and(rows, filters, want):
    assert ids(history.filter_history(rows, **filters)) == want
