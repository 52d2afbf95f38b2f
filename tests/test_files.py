"""Tests for input file change detection and renaming without overwriting."""

import pytest

from propensa.sources import files


def test_fingerprint_tracks_data_files_and_ignores_marker_files(spark, tmp_path):
    fingerprints = [files.fingerprint_listing(spark, str(tmp_path))]
    for name, text in [("part-0", "a"), ("month=1/part-0", "a"), ("part-0", "longer")]:
        files.write_text(spark, f"{tmp_path}/{name}", text)
        fingerprints.append(files.fingerprint_listing(spark, str(tmp_path)))
    assert len(set(fingerprints)) == 4

    files.write_json(spark, f"{tmp_path}/_receipt.json", {"done": True})
    assert files.fingerprint_listing(spark, f"{tmp_path}/") == fingerprints[-1]


def test_rename_does_not_overwrite_destination(spark, tmp_path):
    for name in ("new", "old"):
        files.write_text(spark, f"{tmp_path}/{name}", name)
    with pytest.raises(OSError, match="could not be renamed"):
        files.rename(spark, f"{tmp_path}/new", f"{tmp_path}/old")
    assert files.read_text(spark, f"{tmp_path}/old") == "old"
