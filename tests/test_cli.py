import pytest

from dialworth.cli import main
from dialworth.sources.published import read_published
from tests.odd_tables import HEADER, csv_line, make_watch


def test_csv_files_are_ingested(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        f"{HEADER}\n{csv_line(make_watch(price_usd=9))}\n"
    )
    main(
        [
            "ingest",
            "--csv",
            str(tmp_path / "export.csv"),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert (
        read_published(spark, str(tmp_path / "out"), "listings").first().price_usd == 9
    )


@pytest.mark.parametrize(
    ("job", "result", "n_rows"),
    [(["query", "cleaning_funnel"], "cleaning_funnel", 6), (["catalog"], "menu", 4)],
)
def test_jobs_publish_output_tables(spark, odd_folder, tmp_path, job, result, n_rows):
    main([*job, "--data", odd_folder, "--output", str(tmp_path)])
    assert read_published(spark, str(tmp_path), result).count() == n_rows


def test_stream_stops_after_processing_available_data(spark, odd_folder, tmp_path):
    output = str(tmp_path / "out")
    checkpoint = str(tmp_path / "progress")
    main(
        [
            "stream-profile",
            "--data",
            odd_folder,
            "--output",
            output,
            "--checkpoint",
            checkpoint,
        ]
    )
    assert read_published(spark, output, "profile").count() == 5


@pytest.mark.parametrize(
    "arguments", [[], ["query", "unknown"], ["train", "--model", "somewhere"]]
)
def test_incomplete_commands_are_rejected(arguments):
    with pytest.raises(SystemExit):
        main(arguments)
