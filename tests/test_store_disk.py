"""Test that store writes clean up their shuffle files on executor disks."""

import time
from pathlib import Path

from corate.sources.store import Store, Table


def test_write_removes_its_shuffle_files(spark, tmp_path):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    store = Store(spark, str(tmp_path))
    files_before = list_shuffle_files()
    with store.transaction():
        store.replace(Table("ids", "id bigint", layout=("id",)), spark.range(1000))
        deadline = time.monotonic() + 2
        while list_shuffle_files() - files_before and time.monotonic() < deadline:
            time.sleep(0.05)
    assert not list_shuffle_files() - files_before
