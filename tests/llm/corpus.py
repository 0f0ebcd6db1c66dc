"""Helpers for small test corpora. All texts, addresses and malformed rows are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

DOCUMENT_SCHEMA = "doc_id bigint, text string"
DOCUMENT_WITH_SOURCE_SCHEMA = f"{DOCUMENT_SCHEMA}, source string"

# Names that collide with the operators' intermediate columns, plus some that require quoting.
CONFLICTING_COLUMNS = (
    *(
        "rank",
        "text_hash",
        "record",
        "RECORD_",
        "lookup_entry",
        "keeper",
        "original",
        "blocks",
    ),
    *(
        "shard",
        "lot",
        "quota",
        "line",
        "line_id",
        "bucket",
        "node",
        "root",
        "count",
        "host",
    ),
    *("content", "fold", "label", "first", "a.b", "two words"),
)

_SYLLABLES = "ka lo mi tra sen vu pé dor ish bel qua zi on ße ru fay".split()


def generate_text(seed, words_per_line: int = 80, lines: int = 1) -> str:
    """Generate sentences of synthetic words. Texts from different seeds share no passages."""
    rng = random.Random(seed)

    def generate_word() -> str:
        stem = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        return stem + rng.choice([".", ",", *[""] * 10])

    return "\n".join(
        " ".join(generate_word() for _ in range(words_per_line)).capitalize() + "."
        for _ in range(lines)
    )


def split_on_ascii_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, DOCUMENT_SCHEMA, enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def are_conflicting_columns_preserved(rows: list) -> bool:
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in component_by_node.items()}
