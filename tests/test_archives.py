"""Landing ZIP files; all archives are made up for the tests."""

from __future__ import annotations

import zipfile

from pyspark.sql import functions as F

from questionnaire_spark.sources import archives

ENTRIES = [("projects.json", b"[]"), ("../up é.txt", b"x" * 5000), ("twice", b"1"), ("twice", b"22"),
           ("empty", b"")]


def pack(path, entries, kind=zipfile.ZIP_DEFLATED):
    with zipfile.ZipFile(path, "w", kind) as archive:
        for name, content in entries:
            archive.writestr(zipfile.ZipInfo(name), content, kind)


def found(df):
    return sorted((r.export_id, r.member_pos, r.member, bytes(r.content)) for r in df.collect())


def test_archives_land_whole_and_once(spark, tmp_path):
    files = tmp_path / "files"
    files.mkdir()
    pack(files / "7.zip", ENTRIES)
    pack(files / "8.zip", ENTRIES[:2], zipfile.ZIP_STORED)
    pack(files / "nameless.zip", ENTRIES)
    whole = (files / "7.zip").read_bytes()
    (files / "9.zip").write_bytes(whole[:-30])
    stored = (files / "8.zip").read_bytes()
    at = stored.index(b"x" * 100)
    (files / "10.zip").write_bytes(stored[:at] + b"y" + stored[at + 1:])  # its second entry is damaged
    landing = archives.Landing(spark, str(tmp_path / "landing"))
    want = [(7, k, name, data) for k, (name, data) in enumerate(ENTRIES)]
    want += [(8, k, name, data) for k, (name, data) in enumerate(ENTRIES[:2])]
    assert found(archives.land_archives(landing, str(files))) == want
    assert {r.archive for r in landing.quarantine.read().collect()} == {
        "9.zip", "10.zip", "nameless.zip"}
    # a second run adds nothing but the archive that was mended since
    pack(files / "9.zip", [("late", b"z")])
    assert found(archives.land_archives(landing, str(files))) == [*want, (9, 0, "late", b"z")]


def test_runs_and_name_patterns(spark, tmp_path):
    pack(tmp_path / "1.zip", [(f"{k}.{'txt' if k % 3 else 'pdf'}", b"a" * k) for k in range(40)])
    files = archives.archive_files(spark, str(tmp_path))
    for size in (1, 100, 1 << 20):
        entries = archives.archive_entries(files, r"\.txt$", size).collect()
        assert sorted((r.member_pos, len(r.content)) for r in entries) == [
            (k, k) for k in range(40) if k % 3]


def test_archives_are_shared_out_by_their_content(spark, tmp_path):
    pack(tmp_path / "1.zip", [(str(k), b"a" * 100) for k in range(40)])
    entries = archives.archive_entries(archives.archive_files(spark, str(tmp_path)), run_bytes=200)
    # 20 runs of two entries, which together take less room than one partition may hold
    assert entries.select(F.spark_partition_id()).distinct().count() > 5
