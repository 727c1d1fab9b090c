"""Tests that files Spark treats as hidden are read without copying them through the driver."""

import pytest

from cardloom.sources.filesystem import Folder
from cardloom.sources.scratch import ensure_readable_paths
from tests.support import values


@pytest.fixture(autouse=True)
def no_single_stream(monkeypatch):
    monkeypatch.setattr(
        Folder, "copy", lambda *_: pytest.fail("copied outside of a task")
    )


def test_tasks_copy_hidden_file_once_per_delivery(spark, inbox):
    folder = Folder(spark, str(inbox))
    names = ["_a.csv", ".b 50%.csv", "c.csv"]
    for text in ("first", "sent anew"):
        for name in names:
            (inbox / name).write_text(text)
        paths = ensure_readable_paths(spark, folder, names)
        assert values(spark.read.text(paths), "value") == [text] * 3
        assert ensure_readable_paths(spark, folder, names) == paths


@pytest.mark.parametrize("name", ["_parts.parquet", ".parts.parquet"])
def test_hidden_directory_of_part_files_is_read_in_place(spark, inbox, name):
    spark.range(6, numPartitions=3).write.parquet(str(inbox / name))
    folder = Folder(spark, str(inbox))
    [path] = ensure_readable_paths(spark, folder, [name])
    assert path == f"{folder.path}/{name}"
    assert values(spark.read.parquet(path), "id") == list(range(6))
    assert spark.read.load(path, "binaryFile").count() == 3
