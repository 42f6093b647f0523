"""What jobs leave in the work folder, and how it goes away."""

import glob

import pytest

from cratedigger import session
from cratedigger.__main__ import main
from cratedigger.session import discard_run_dirs, new_run_dir
from tests.conftest import tables


def test_only_folders_of_this_process_are_deleted(spark, monkeypatch):
    monkeypatch.setattr(session, "_run_dirs", [])
    mine, other = new_run_dir(spark, "mine"), new_run_dir(spark, "other")
    for folder in (mine, other):
        spark.range(3).write.parquet(f"{folder}/numbers")
    session._run_dirs.remove(other)
    assert discard_run_dirs(spark) == 1
    assert spark.read.parquet(f"{other}/numbers").count() == 3
    assert not glob.glob(mine.removeprefix("file:"))
    assert discard_run_dirs(spark) == 0


def test_a_command_keeps_its_result_only(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "_run_dirs", [])
    out, folder = str(tmp_path / "out"), tables("sf0.001")
    work = f"{session.work_root(spark)}/cratedigger/catalog_dump_merge-*".removeprefix("file:")
    before = set(glob.glob(work))
    main(["catalog_dump_merge", "--tables", folder, "--out", out, "--discard-work"])
    assert spark.read.parquet(out).count() > 0
    assert set(glob.glob(work)) == before
    with pytest.raises(SystemExit):
        main(["catalog_dump_merge", "--tables", folder, "--discard-work"])
