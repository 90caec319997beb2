import random
import re

import pytest
from macrolake.llm import queries
from macrolake.llm.workspace import Workspace
from tests.llm.support import generate_words, write_corpus

NATIVE_REPORTS = [
    queries.benchmark_overlap,
    queries.license_findings,
    queries.personal_data,
]


def generate_language_text(seed, num_words):
    return " ".join(
        random.Random(seed).choices(generate_words("language", 300), k=num_words)
    )


@pytest.mark.parametrize("report", NATIVE_REPORTS)
def test_native_reports_avoid_python_udfs_and_handle_empty_tables(
    spark, tmp_path, monkeypatch, report
):
    intermediate_dfs = []
    original_keep = Workspace.keep
    monkeypatch.setattr(
        Workspace,
        "keep",
        lambda self, df: intermediate_dfs.append(df) or original_keep(self, df),
    )
    result_df = report(spark, write_corpus(tmp_path))
    assert result_df.collect() == []
    for step_df in [*intermediate_dfs, result_df]:
        plan = step_df._jdf.queryExecution().optimizedPlan().toString()
        assert not re.search("Python|Pandas|Arrow|RDD|Cross", plan)
