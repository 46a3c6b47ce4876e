"""Helpers for building small test corpora. All words, texts and sites are synthetic."""

import itertools
import random
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOC_SCHEMA = "doc_id BIGINT, text STRING"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "key",
        "item",
        "root",
        "shard",
        "block",
        "bucket",
        "n",
        "count",
        "size",
        "score",
        "keep",
        "class_id",
        "verdict",
    ),
    *(
        "range",
        "span",
        "own",
        "folder",
        "number",
        "weight",
        "is_positive",
        "payload",
        "digest",
        "overlap",
        "ids",
    ),
)


class ZipfTextGenerator:
    """Generates random text in a synthetic language whose word frequencies follow Zipf's law."""

    def __init__(
        self, seed: int, syllables: str = "ka lo mi nu pe ra si to vu ze an or"
    ) -> None:
        self.chance = random.Random(seed)
        words_by_length = (
            map("".join, itertools.product(syllables.split(), repeat=length))
            for length in (1, 2, 3, 4)
        )
        self.vocabulary = list(itertools.chain.from_iterable(words_by_length))
        self._weights = list(
            itertools.accumulate(
                1 / rank for rank in range(2, len(self.vocabulary) + 2)
            )
        )

    def text(self, n_words: int) -> str:
        return " ".join(
            self.chance.choices(self.vocabulary, cum_weights=self._weights, k=n_words)
        )

    def texts(self, count: int, min_words: int = 40, max_words: int = 200) -> list[str]:
        return [
            self.text(self.chance.randint(min_words, max_words)) for _ in range(count)
        ]

    def edited(self, text: str, n_edits: int) -> str:
        """Return the text with `n_edits` words replaced at random."""
        words = text.split()
        for position in self.chance.sample(range(len(words)), n_edits):
            words[position] = self.chance.choice(self.vocabulary)
        return " ".join(words)


def create_df(
    spark: SparkSession, records: Iterable[Sequence[Any]], schema: str = DOC_SCHEMA
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, record)) for record in records], arrow_schema
    )
    return spark.createDataFrame(table, schema).repartition(3)


def add_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {
            name: F.lit(f"my {name}")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in docs.columns
        }
    )


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def brute_force_components(
    n_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[int]:
    """Label each node with the smallest node ID in its connected component, checking all pairs for edges."""
    neighbours = defaultdict(list)
    for left, right in itertools.combinations(range(n_nodes), 2):
        if has_edge(left, right):
            neighbours[left].append(right)
            neighbours[right].append(left)
    component_ids: dict[int, int] = {}
    for start in range(n_nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return [component_ids[node] for node in range(n_nodes)]
