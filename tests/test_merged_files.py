"""Tests for merging output folders into sorted files and assigning line numbers."""

import random
from pathlib import Path

import pytest

from linktally.session import settings
from linktally.sinks.filesystem import Folder
from linktally.sinks.merged_files import merge_folders
from linktally.sources.text_files import read_numbered_lines
from tests.support import rows, write_text_files

LINES = [
    f'["{prefix}{index}",{index}]'
    for index in range(2_000)
    for prefix in ("", "Z", "～", "😀")
]
BYTE_SORTED_LINES = sorted(LINES, key=str.encode)


@pytest.fixture(params=[False, True])
def joins_files(spark, request):
    """Run with and without file concatenation, which Hadoop's local file system supports only without checksums."""
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    raw_fs_conf = {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }
    for name, value in raw_fs_conf.items() if request.param else ():
        hadoop_conf.set(name, value)
    yield request.param
    for name in raw_fs_conf:
        hadoop_conf.unset(name)


def test_range_partitions_merge_into_single_byte_sorted_file(
    spark, tmp_path, joins_files
):
    assert Folder(spark, str(tmp_path)).can_join_files() == joins_files
    shuffled_lines = random.Random(6).sample(LINES, len(LINES))
    part_files = {f"part-{part}": shuffled_lines[part::3] for part in range(3)}
    write_text_files(
        tmp_path / "report",
        {**part_files, "_SUCCESS": ["marker"], ".note.crc": ["checksum"]},
    )

    partition_conf = {
        "spark.sql.shuffle.partitions": "12",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, partition_conf):
        (merged_path,) = merge_folders(spark, str(tmp_path), ["report"])

    assert (
        Path(merged_path).read_text(encoding="utf-8").splitlines() == BYTE_SORTED_LINES
    )
    assert not list(tmp_path.glob("_*"))
    with pytest.raises(FileExistsError):
        merge_folders(spark, str(tmp_path), ["report"])


def test_lines_are_numbered_in_file_order_across_many_splits(spark, tmp_path):
    files = {"a.txt": LINES, "b.txt": ["same", "", "same"]}
    write_text_files(tmp_path, files)
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "5000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        actual = rows(
            read_numbered_lines(spark, [str(tmp_path / name) for name in files])
        )
    assert actual == [
        (name, line_number, line)
        for name, lines in files.items()
        for line_number, line in enumerate(lines, 1)
    ]
