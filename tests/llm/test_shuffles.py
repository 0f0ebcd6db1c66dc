"""Check shuffles and Python UDF usage in the corpus queries, using synthetic text."""

import re

from pyspark.sql import functions as F

from castlake.llm.queries import fuzzy_deduplicated_texts
from castlake.llm.site_templates import extract_main_text
from tests.support import get_physical_plan, rows, table


def test_text_extraction_does_not_broadcast_or_shuffle_subtree_hashes(spark):
    pages = [
        (f"http://a.example/{n}", f"<p>Site slogan</p><p>Story {n}</p>")
        for n in range(4)
    ]
    extracted_df = extract_main_text(table(spark, "url string, html string", pages))
    plan = get_physical_plan(extracted_df)
    assert "Broadcast" not in plan and not re.search(r"Exchange .*subtree", plan)
    assert rows(extracted_df.select("text")) == [(f"Story {n}",) for n in range(4)]


def test_fuzzy_line_deduplication_runs_no_python_on_executors(
    spark, tmp_path, monkeypatch
):
    line = "The harbour office opens at nine and closes when the last ferry of the day has left."
    docs_df = table(spark, "doc_id bigint, text string", [(1, line), (2, f"{line}!")])
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.delattr(F, "arrow_udf")
    deduplicated_df = fuzzy_deduplicated_texts(spark, str(tmp_path))
    assert rows(deduplicated_df.select("doc_id", "text")) == [(1, line), (2, "")]
