from __future__ import annotations

import pytest

from reelwire.llm import cli
from tests.llm.corpus import collect_column, write_texts
from tests.support import write_tables


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(query.__name__ in help_text for query in cli.COMMANDS)


def test_writes_result_under_query_name(spark, tmp_path):
    cli.main(
        [
            "quality_verdicts",
            write_texts(tmp_path, "documents", [None, "one two"]),
            f"{tmp_path}/out",
        ]
    )
    assert collect_column(
        spark.read.parquet(f"{tmp_path}/out/quality_verdicts"), "n_words"
    ) == [0, 2]


def test_writes_warc_files_alongside_manifest(spark, tmp_path):
    cli.main(
        [
            "archived_pages",
            write_tables(tmp_path, {"pages": [(1, None, "<p>a")]}),
            f"{tmp_path}/out",
        ]
    )
    assert collect_column(
        spark.read.parquet(f"{tmp_path}/out/archived_pages"), "status"
    ) == ["ok"]
    assert list(tmp_path.glob("out/warc/*.warc.gz"))
