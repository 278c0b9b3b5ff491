from tests.test_uploads import PICTURES, build_zip
from tidemill import cli
from tidemill.sources.store import FolderStore


def test_list_prints_query_descriptions(capsys):
    cli.main(["list"])
    assert (
        "clean_products                The first row of every product."
        in capsys.readouterr().out
    )


def test_query_with_parameters_writes_to_target(spark, tiny, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    cli.main(
        [
            "query",
            "film_chart",
            tiny,
            "--set",
            "charts={50: 3}",
            "--target",
            str(tmp_path),
        ]
    )
    assert (
        FolderStore(spark, str(tmp_path))
        .read("film_chart")
        .where("percentile = 50")
        .count()
        == 3
    )


def test_job_loads_model_by_import_path(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "summer 100%.zip").write_bytes(build_zip(*PICTURES))
    cli.main(
        [
            "filter-people",
            f"{tmp_path}/in",
            f"{tmp_path}/out",
            "tidemill.models.stand_ins:digest_detector",
        ]
    )
    assert [path.name for path in (tmp_path / "out" / "archives").iterdir()] == [
        "summer 100%.zip"
    ]
