from tests.compare import assert_rows, values
from wardset.operators.annotations import TableKeys, annotate_table
from wardset.operators.integrity import (
    ForeignKey,
    cascade_drop_orphans,
    drop_orphans,
    integrity_report,
    validate_tables,
)


def keep(name, rows):
    return rows


def test_duplicate_parent_keys_do_not_duplicate_child_rows(table):
    child = table("owner long", (1,), (1,), (2,), (2,), (3,), (None,))
    parent = table("id long", (1,), (1,), (None,))
    assert values(drop_orphans(child, parent, "owner", "id"), "owner") == [1, 1]
    assert_rows(integrity_report(child, parent, "owner", "id"), [(6, 2, 4, 1, 2)])
    assert_rows(
        integrity_report(child.limit(0), parent, "owner", "id"), [(0, 0, 0, 0, 0)]
    )


def test_cascade_is_order_independent_and_idempotent(table):
    tables = {
        "leaves": table("branch long", (10,), (10,), (20,), (30,)),
        "branches": table("branch long, root long", (10, 1), (20, 2), (30, None)),
        "roots": table("id long", (1,)),
    }
    keys = [
        ForeignKey("leaves", "branch", "branches"),
        ForeignKey("branches", "root", "roots", "id"),
    ]
    first_run = cascade_drop_orphans(tables, keys, keep)
    for result in (first_run, cascade_drop_orphans(first_run, keys[::-1], keep)):
        assert_rows(result["branches"], [(10, 1)])
        assert_rows(result["leaves"], [(10,), (10,)])


def test_cascade_enforces_multiple_foreign_keys_on_one_column(spark):
    tables = {
        "child": spark.range(1, 4),
        "first": spark.range(1, 3),
        "second": spark.range(2, 4),
    }
    keys = [ForeignKey("child", "id", "first"), ForeignKey("child", "id", "second")]
    assert values(cascade_drop_orphans(tables, keys, keep)["child"], "id") == [2]


def test_self_referencing_table_drops_orphan_chains_and_keeps_cycles(spark, table):
    orders = table(
        "id long, follows long", (1, 1), (2, 1), (3, 4), (4, 3), (5, 9), (6, 5), (7, 6)
    )
    keys = [
        ForeignKey("orders", "follows", "orders", "id"),
        ForeignKey("notes", "id", "orders"),
    ]
    result = cascade_drop_orphans(
        {"notes": spark.range(9), "orders": orders}, keys, keep
    )
    assert (
        values(result["orders"], "id") == values(result["notes"], "id") == [1, 2, 3, 4]
    )


def test_validation_derives_checks_from_annotations(table):
    people = annotate_table(table("id long", (1,), (1,), (2,)), TableKeys("id"))
    calls = annotate_table(
        table(
            "caller long, callee long, at int",
            (1, 2, 5),
            (8, 9, None),
            (8, 9, 5),
            (1, 9, 5),
        ),
        TableKeys(None, {"caller": "people", "callee": "people"}, "at"),
    )
    report = validate_tables({"people": people, "calls": calls})
    assert_rows(report, [("people", 3, 1, 0, 0), ("calls", 4, 0, 3, 1)])
