"""A table may be one file or a folder of part files; a stream reads either whole."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from ledgerlens.plans import stream_jobs
from ledgerlens.schemas import TABLES
from tests.conftest import assert_same_rows, table_folder

JOBS = [
    "stream_assign_packs",
    "stream_audit_note_commands",
    "stream_balances",
    "stream_note_command_rejects",
    "stream_note_commands",
    "stream_route_postings",
    "stream_screen_payments",
    "stream_transfer_order_rejects",
    "stream_transfer_orders",
]


@pytest.fixture(scope="module")
def in_parts(tmp_path_factory):
    """The odd tables, each a folder of three part files."""
    folder, source = tmp_path_factory.mktemp("tables"), table_folder("odd")
    for name in TABLES:
        table = pq.read_table(os.path.join(source, f"{name}.parquet"))
        size = -(-table.num_rows // 3)
        (folder / f"{name}.parquet").mkdir()
        for i in range(3):
            pq.write_table(table.slice(i * size, size), folder / f"{name}.parquet" / f"part-{i}.parquet")
    return str(folder)


@pytest.mark.parametrize("name", JOBS)
def test_streams_read_tables_in_parts(spark, in_parts, name):
    assert_same_rows(getattr(stream_jobs, name)(spark, in_parts), table_folder("odd"), getattr(stream_jobs, f"{name.upper()}_SQL"))
