"""Tests for detecting changes to a table's files."""

import os

from waybill.storage import fingerprint_files


def test_fingerprint_changes_when_files_are_added_or_modified(spark, tmp_path):
    def get_fingerprint():
        return fingerprint_files(spark, [str(tmp_path)])

    fingerprints = [get_fingerprint()]
    for name in ("first", "second"):
        (tmp_path / name).write_text("rows")
        fingerprints.append(get_fingerprint())
    os.utime(tmp_path / "second", (1, 1))
    fingerprints.append(get_fingerprint())
    assert len(set(fingerprints)) == len(fingerprints)
    assert get_fingerprint() == fingerprints[-1]
