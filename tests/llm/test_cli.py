"""Tests for the corpus jobs CLI."""

import pytest

from routeshift.llm.cli import JOBS, main
from routeshift.llm.token_store import read_token_store
from tests.llm.support import collect_sorted_by_id, documents


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in JOBS)


def test_jobs_share_output_directory_and_outputs_persist_after_run(spark, tmp_path):
    documents(spark, ["one two three", "One two three", None]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    for job in ("simhash_groups", "stored_tokens"):
        main([job, str(tmp_path), f"{tmp_path}/out"])
    groups, token_index = (
        collect_sorted_by_id(spark.read.parquet(f"{tmp_path}/out/{job}.parquet"))
        for job in ("simhash_groups", "stored_tokens")
    )
    assert [row.component_id for row in groups] == [0, 0, 2]
    stored_rows = collect_sorted_by_id(
        read_token_store(spark, f"{tmp_path}/out/stored_tokens")
    )
    assert (
        [len(row.ids) for row in stored_rows]
        == [row.n_tokens for row in token_index]
        == [4, 4, 1]
    )
