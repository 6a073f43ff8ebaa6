"""Test uploaded file parsing against Python's CSV reader. The files defined here are synthetic edge cases."""

import pyarrow.parquet as pq
import pytest

from patronage.operators import uploads
from patronage.plans.uploads import UploadStore
from patronage.queries import loading
from patronage.sources.keyed_table import KeyedTable
from tests import brute_force
from tests.building import DIRTY_ORDERS, HEADER, create_df, inject_failure
from tests.comparing import assert_rows, assert_scalable_plans

RECORD = "1,2,2025-01-02,3.50,completed"
CONTENTS = [
    None,
    "",
    "\ufeff",
    "\r\n\n",
    HEADER,
    HEADER + DIRTY_ORDERS,
    f"\ufeff\r\n\n{HEADER}\r\n\r\n{RECORD}\r\n{RECORD}",
    '\ufeff"customer_id","order_id","order_date","order_value","order_status"\n"1","2","","","com""pl,eted"\n',
    f'note,{HEADER}\n"two\n\nlines, and ""quotes""\r\n",{RECORD}\n"ends in a backslash\\",{RECORD}\n5" nail,{RECORD}',
    f'{HEADER}\n1,2\n{RECORD},surplus,more\n,,,,\n \n""\n1,2,2025-01-02,3.50,"line\nbreak"\n',
    f"order_status,order_value,{HEADER}\nshipped,-1,{RECORD}\n",
    f'{HEADER},note\n{RECORD},"' + 'long ""note"",\n' * 8000 + f'"\n{RECORD},🎁\n',
    "order_id,order_date\n1,someday\n",
    f"{HEADER.upper()}\n{RECORD}\n",
    f" {HEADER}\n{RECORD}\n",
]


def create_files_df(spark, contents):
    rows = [(file_id, f"file-{file_id}.csv", content) for file_id, content in contents]
    return create_df(spark, rows, "file_id long, file_name string, content string")


def expected_orders(contents):
    return [
        order for file in contents for order in brute_force.parse_file_orders(*file)
    ]


def expected_findings(contents):
    return [
        finding
        for file in contents
        for finding in brute_force.compute_file_findings(*file)
    ]


def test_parses_and_validates_csv_edge_cases(spark, either_size):
    contents = list(enumerate(CONTENTS))
    assert_rows(
        uploads.parse_uploaded_orders(create_files_df(spark, contents)),
        expected_orders(contents),
    )
    assert_rows(
        uploads.validate_files(create_files_df(spark, contents)),
        [brute_force.compute_file_checks(*file) for file in contents],
    )
    assert_rows(
        uploads.file_findings(create_files_df(spark, contents)),
        expected_findings(contents),
    )


def test_order_file_findings_match_reference(spark, data_dir):
    files = pq.read_table(f"{data_dir}/order_files.parquet").to_pydict()
    assert_rows(
        loading.order_file_findings(spark, data_dir),
        expected_findings(zip(files["file_id"], files["content"])),
    )


def test_loads_and_validates_order_files_with_scalable_plans(spark, data_dir, events):
    files = pq.read_table(f"{data_dir}/order_files.parquet").to_pylist()
    contents = [(file["file_id"], file["content"]) for file in files]
    assert_rows(loading.load_order_files(spark, data_dir), expected_orders(contents))
    assert_rows(
        loading.order_file_checks(spark, data_dir),
        [brute_force.compute_file_checks(*file) for file in contents],
    )
    assert_scalable_plans(events)


def test_unclosed_quote_does_not_affect_other_files(spark):
    contents = [
        (1, f'{HEADER}\n1,"2,2025-01-02\n{RECORD}\n'),
        (2, f"{HEADER}\n{RECORD}\n"),
    ]
    assert_rows(
        uploads.parse_uploaded_orders(create_files_df(spark, contents)).filter(
            "file_id = 2"
        ),
        expected_orders(contents[1:]),
    )


def test_loads_each_file_exactly_once_after_failure(spark, tmp_path, monkeypatch):
    store = UploadStore(spark, str(tmp_path))
    contents = [
        (1, HEADER + DIRTY_ORDERS),
        (2, None),
        (3, "order_id,order_date\n"),
        (4, f"{HEADER}\n{RECORD}"),
    ]
    inject_failure(monkeypatch, KeyedTable, "upsert", after=True)
    with pytest.raises(RuntimeError, match="stopped"):
        store.load(create_files_df(spark, contents[:1]))
    store.load(create_files_df(spark, contents[:3]))
    store.load(create_files_df(spark, [(1, f"{HEADER}\n9,9,,,"), *contents[1:]]))

    assert_rows(store.orders(), expected_orders(contents))
    expected_rejections = [
        (2, "empty file"),
        (3, "absent columns: customer_id,order_status,order_value"),
    ]
    assert_rows(store.rejected_files().drop("file_name"), expected_rejections)
