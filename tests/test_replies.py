"""Tests for the content of reply files and the sort in the query plan that produces them."""

from filedrop.jobs import replies
from filedrop.sources.tables import SCHEMAS
from tests.support import read_tree_files, populate_tree

HEADER = b"line_no,verdict,member_code,segment,points\n"


def lines(*member_codes: str) -> bytes:
    return "".join(
        f"{code},gold,5,2025-03-02 00:00:00\n" for code in member_codes
    ).encode()


def test_replies_preserve_line_order_for_edge_cases_and_sort_narrow_rows(
    table, trees, monkeypatch
):
    plans, export_files = [], replies.export_files

    def export_files_spy(df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().optimizedPlan())
        return export_files(df, *args, **kwargs)

    monkeypatch.setattr(replies, "export_files", export_files_spy)
    feed_rows = [
        (feed_id, 1, "inbound", "in", f"out{feed_id}", "x.csv", *(None,) * 7)
        for feed_id in (2, 10)
    ]
    # The members and the malformed line are synthetic test data.
    members = [
        ("m1", "", 7),
        ("twice", "a", None),
        ("twice", "a", None),
        (None, "b", 1),
    ]
    profiles = table("member_code STRING, segment STRING, points INT", *members)
    edge_case_csv = lines("m1", "m1") + b"\nbad line\n" + lines("", "m2", "twice")
    populate_tree(
        trees["1"],
        {
            "out2/a.csv": edge_case_csv,
            "out2/empty.csv": b"",
            "out10/a.csv": lines("m2"),
        },
    )
    replies.upload_replies(
        table(SCHEMAS["feeds"], *feed_rows), profiles, trees, "replies"
    )
    assert read_tree_files(trees["1"].subtree("replies")) == {
        "2/a.csv": HEADER
        + b"1,known,m1,,7\n2,known,m1,,7\n4,bad,,,\n5,bad,,,\n6,unknown,m2,,\n7,known,twice,a,\n7,known,twice,a,\n",
        "10/a.csv": HEADER + b"1,unknown,m2,,\n",
    }
    [plan] = plans
    while plan.nodeName() != "Sort":
        plan = plan.child()
    assert not {"tree", "path", "header", "record"} & set(plan.schema().fieldNames())
