"""End-to-end tests for the CLI, from creating a corpus to querying it."""

import pytest

from citeloom import cli
from tests.support import builders as b
from tests.support.sessions import assert_same_rows


def test_create_load_delete_and_query(spark, tmp_path, capsys):
    def run_cli(*argv):
        cli.run(spark, cli.parse_args([str(arg) for arg in argv]))
        return capsys.readouterr().out

    corpus_dir = tmp_path / "corpus"
    page_path = tmp_path / "page.xml"
    # Both records are synthetic.
    page_path.write_text(
        b.build_oai_page(
            b.record(b.build_theory_paper("1", "Gone")),
            b.record(b.build_theory_paper("2", "Kept")),
        )
    )
    run_cli("create", corpus_dir)
    assert (
        run_cli("load", corpus_dir, page_path, "--feed", "inspire").count("added") == 2
    )
    run_cli("delete", corpus_dir, "--id", "1")
    assert "false" in run_cli("lookup", corpus_dir, "--id", "0704.0001")
    run_cli(
        "sql",
        corpus_dir,
        "SELECT title FROM inspire_papers",
        "--output",
        tmp_path / "titles",
    )
    assert spark.read.parquet(str(tmp_path / "titles")).collect() == [("Kept",)]


def test_database_import_requires_exported_tables_and_preserves_all_rows(
    spark, tmp_path
):
    rows = [("07", None), ("07", None), ("1", ""), ("2", "a\nb"), ("3", "4")]
    export_dir = b.write_tables(tmp_path, {"inspire_references": rows})
    corpus_dir = str(tmp_path / "corpus")
    output_dir = str(tmp_path / "stored")
    with pytest.raises(SystemExit):
        cli.parse_args(["create", corpus_dir, "--from-sqlite", "corpus.db"])
    cli.run(
        spark, cli.parse_args(["create", corpus_dir, "--from-tables", str(export_dir)])
    )
    cli.run(
        spark,
        cli.parse_args(
            [
                "sql",
                corpus_dir,
                "SELECT id, ref_id FROM inspire_references",
                "--output",
                output_dir,
            ]
        ),
    )
    assert_same_rows(spark.read.parquet(output_dir), rows)


def test_missing_corpus_folder_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        cli.run(
            spark,
            cli.parse_args(
                [
                    "publish",
                    str(tmp_path / "typo"),
                    "listing.txt",
                    str(tmp_path / "store"),
                ]
            ),
        )


@pytest.mark.parametrize(
    "argv",
    [
        "load corpus --feed inspire --dry-run",
        "delete corpus",
        "add corpus --id 1",
        "query unknown data",
    ],
)
def test_rejects_incomplete_commands(argv):
    with pytest.raises(SystemExit):
        cli.parse_args(argv.split())
