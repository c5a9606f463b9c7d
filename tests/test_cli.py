import pytest

from spinledger.cli import main
from spinledger.registry import discover_queries


def test_overview_lists_every_query_with_description(capsys):
    main([])
    query_lines = [
        line.split() for line in capsys.readouterr().out.splitlines() if line[0] == " "
    ]
    assert [words[0] for words in query_lines] == list(discover_queries())
    assert all(len(words) > 3 for words in query_lines)


def test_job_requires_output_option(spark, corner_shop, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["fill_missing_values", corner_shop], spark)
    assert "--output" in capsys.readouterr().err
    main(
        [
            "fill_missing_values",
            corner_shop,
            "--output",
            str(tmp_path),
            "--default",
            "?",
        ],
        spark,
    )
    assert spark.read.parquet(str(tmp_path / "track.parquet")).first().composer == "?"
