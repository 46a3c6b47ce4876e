"""Helpers for building test inputs and comparing results. All IP addresses, DOIs and sites are synthetic."""

import itertools
import random
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path
from typing import Any
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from linktally import MonthRange
from linktally.operators.parsing import resolutions
from linktally.operators.suffixes import SuffixList
from linktally.plans.sql import build_standalone_query
from linktally.session import settings
from linktally.sinks.filesystem import Folder
from linktally.sources.archive import LINE_SCHEMA, TABLE_SCHEMAS

YEAR_2013 = MonthRange.parse("2013-01", "2013-12")
RULES = [
    "// comment",
    "",
    "test",
    "xa",
    "co.xa",
    "city.port.xb",
    "*.qz",
    "!www.qz",
    "files.cloud.test",
]

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def log_line(
    when: str | datetime = "2013-03-05 10:00:00",
    doi: str = "10.1/a",
    referrer: str = "http://www.site.test/",
    status: str = "200/OK",
    client: str = "240.0.0.1",
    zone: str = ".000Z",
) -> str:
    return f'{client} HTTP:HDL "{when}{zone}" 1 1 5ms {doi} "{status}" "{referrer}"'


def generate_corrupted_texts(
    texts: Sequence[str], fragments: Sequence[str], count: int, seed: int
) -> list[str]:
    """Generate corrupted copies of the texts, each with up to three fragments inserted or replacing a character."""
    rng, corrupted_texts = random.Random(seed), []
    for _ in range(count):
        characters = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(characters) + 1)
            characters[position : position + rng.randrange(2)] = rng.choice(fragments)
        corrupted_texts.append("".join(characters))
    return corrupted_texts


def _to_arrow_table(rows: Iterable[Sequence[Any]], schema: str) -> pa.Table:
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str) -> DataFrame:
    """Create a DataFrame that, like real input, is evaluated through codegen rather than at planning time."""
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema).repartition(3)


def assign_line_ids(
    files: dict[str, list[str | None]], first_id: int = 1
) -> list[tuple]:
    records = [(name, line) for name, lines in files.items() for line in lines]
    return [(line_id, *row) for line_id, row in enumerate(records, first_id)]


def make_lines_df(spark: SparkSession, files: dict[str, list[str | None]]) -> DataFrame:
    return table(spark, assign_line_ids(files), LINE_SCHEMA)


def make_rules_df(spark: SparkSession, rules: Iterable[str]) -> DataFrame:
    return table(spark, [(rule,) for rule in rules], "raw_line STRING")


def make_resolutions_df(spark: SparkSession, lines: list[str]) -> DataFrame:
    return resolutions(make_lines_df(spark, {"access_log_201303_n1": lines}), YEAR_2013)


def make_referrals_df(suffixes: SuffixList, lines: list[str]) -> DataFrame:
    return suffixes.with_sites(make_resolutions_df(suffixes.rules.sparkSession, lines))


def write_parquet(path: Path, rows: Iterable[Sequence[Any]], schema: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)


def write_archive(folder: Path, **tables: Iterable[Sequence[Any]]) -> str:
    """Write an archive with the given rows and return its path. Unspecified tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def write_text_files(folder: Path, files: dict[str, list[str]]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (folder / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(folder)


def get_file_mtimes(folder: Path | str) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under the folder."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the `explain` output, raising the metadata length limit to avoid truncation."""
    explain_settings = settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}
    )
    with explain_settings, redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@contextmanager
def plans_of_writes() -> Iterator[dict[str, str]]:
    """Capture the query plan of each Parquet write in the block, keyed by path in write order."""
    original_write = DataFrameWriter.parquet
    plans = {}

    def capture_plan_and_write(
        writer: DataFrameWriter, path: str, **options: Any
    ) -> None:
        plans[path] = get_query_plan(writer._df)
        original_write(writer, path, **options)

    with mock.patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans


class SimulatedCrash(Exception):
    """A failure injected by a test."""


@contextmanager
def power_cut_before_commit(number: int) -> Iterator[None]:
    """Simulate a crash just before the block's `number`-th table commit, after its data has been written."""
    original_create_json = Folder.create_json
    call_counter = itertools.count(1)

    def create_json_or_crash(folder: Folder, name: str, value: Any) -> None:
        if next(call_counter) == number:
            raise SimulatedCrash("the power was cut")
        original_create_json(folder, name, value)

    with mock.patch.object(Folder, "create_json", create_json_or_crash), pytest.raises(
        Exception, match="the power was cut"
    ):
        yield


def _normalize_value(value: Any) -> Any:
    if isinstance(value, float):
        return float(f"{value:.12g}")
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return value


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of plain tuples, with timestamps in UTC."""
    records = (df.select(*columns) if columns else df).toArrow().to_pylist()
    return sorted(
        map(_normalize_value, records),
        key=lambda row: [(value is not None, value) for value in row],
    )


def run_sql(archive_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{archive_dir}/{name}.parquet").create_view(name)
    return connection.sql(sql)


def select(archive_dir: str, sql: str) -> list[tuple]:
    """Run a query in DuckDB and return its rows. The query may reference the library's SQL statements by name."""
    return run_sql(archive_dir, build_standalone_query(sql)).fetchall()


def assert_matches_sql(result_df: DataFrame, archive_dir: str, sql: str) -> None:
    sql_result = run_sql(archive_dir, sql)
    assert result_df.columns == sql_result.columns
    actual = Counter(rows(result_df))
    expected = Counter(map(_normalize_value, sql_result.fetchall()))
    assert (
        actual == expected
    ), f"{archive_dir}: unexpected {list(actual - expected)[:5]}, missing {list(expected - actual)[:5]}"
