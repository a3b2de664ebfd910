import runpy
import sys

from borrowdesk import cli
from tests.llm.corpus import documents


def test_corpus_query_runs_as_subcommand(spark, tmp_path, monkeypatch):
    documents(spark, ["longest", "mid", "mid"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    monkeypatch.setattr(
        sys,
        "argv",
        ["", "document_shards", str(tmp_path), "--shards=2", f"--save={tmp_path}/out"],
    )
    runpy.run_module("borrowdesk.llm", run_name="__main__")
    assert sorted(
        spark.read.parquet(f"{tmp_path}/out").groupBy("shard").sum("size").collect()
    ) == [(0, 8), (1, 8)]
