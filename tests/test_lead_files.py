"""Cleaning of landed lead CSV files: order, restarts, repeats and unusable files."""

import os
import shutil

from shoplens.streaming.lead_files import LeadFileTables, clean_landed_files

# Made-up leads.  Files land in the order of this list; headers differ.
FILES = [
    ("in/b.csv", "full_name,email_address,age,date_joined,notes\n"
                 ' Ann ,ann@x.org,30,2024-01-02,"two\nlines, ""quoted"""\nBob,bob@x.org,200,2024-01-02,\nNo Mail,,,2024-01-05,\n'),
    ("in/a.csv", "email_address,full_name,date_joined,age\n"
                 "ann@x.org,Later Ann,2024-01-03,31\nbob@x.org,Bob,2023-02-30,40\ncat,Cat,2024-01-03,\nAnn@x.org,Upper Ann,2024-1-3,\n"),
    ("in/broken.csv", "name,email_address\nEve,eve@x.org\n"),
    ("in/c.csv", "full_name,email_address,date_joined\nBob,bob@x.org,2024-01-09\nEve,eve@x.org,2024-01-09\nStill No Mail,NA,2024-01-09\n N/A,z@x.org,2024-01-01\n"),
    ("in/empty.csv", "full_name\n"),
]
KEPT = [("in/a.csv", "Ann@x.org", "Upper Ann"), ("in/b.csv", None, "No Mail"), ("in/b.csv", "ann@x.org", "Ann"),
        ("in/c.csv", "eve@x.org", "Eve"), ("in/c.csv", "z@x.org", "N/A")]
REPORT = [("in/a.csv", 4, 1, None), ("in/b.csv", 3, 2, None), ("in/broken.csv", 0, 0, "no full_name column"), ("in/c.csv", 4, 2, None), ("in/empty.csv", 0, 0, None)]


def land(folder, files, first=0):
    for i, (name, text) in enumerate(files):
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text, newline="")
        os.utime(path, (1_700_000_000 + first + i,) * 2)


def results(spark, tables):
    leads = [(r.source_file, r.email_address, r.full_name) for r in tables.read_cleaned(spark).collect()]
    report = [tuple(r)[:4] for r in tables.read_report(spark).collect()]
    return sorted(leads, key=str), sorted(report)


def test_one_lead_per_email_however_files_are_batched(spark, tmp_path):
    land(tmp_path / "landing", FILES)
    for max_files in (1, 3, 100):
        out = tmp_path / f"out{max_files}"
        tables = LeadFileTables(str(out / "leads"), str(out / "report"))
        clean_landed_files(spark, str(tmp_path / "landing"), tables, str(out / "ckpt"), max_files)
        leads, report = results(spark, tables)
        assert leads == sorted(KEPT, key=str) and report == REPORT
    ann = tables.read_cleaned(spark).where("email_address = 'ann@x.org'").first()
    assert (ann.age, ann.notes, ann.phone_number) == (30.0, 'two\nlines, "quoted"', None)


def test_restarts_and_repeated_files_change_nothing(spark, tmp_path):
    landing, tables = tmp_path / "landing", LeadFileTables(str(tmp_path / "leads"), str(tmp_path / "report"))

    def run():
        clean_landed_files(spark, str(landing), tables, str(tmp_path / "ckpt"), 2)
        return results(spark, tables)

    land(landing, FILES[:2])
    first = run()
    land(landing, FILES[:1], first=50)  # the same file once more
    assert run() == first
    land(landing, FILES[2:], first=100)
    assert run() == (sorted(KEPT, key=str), REPORT)

    # A stop after the last batch was written but not yet marked as done: it runs again.
    last = max(int(p.name) for p in (tmp_path / "ckpt" / "commits").iterdir() if p.name.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        (tmp_path / "ckpt" / "commits" / name).unlink()
    assert run() == (sorted(KEPT, key=str), REPORT)
    shutil.copytree(landing / "in", landing / "again")  # the same rows under new names are no new leads
    assert run()[0] == sorted(KEPT, key=str)


def test_batches_measured_in_bytes(spark, tmp_path):
    land(tmp_path / "landing", FILES)
    for max_bytes, batches in ((1, len(FILES)), (1 << 20, 1)):
        out = tmp_path / f"out{max_bytes}"
        tables = LeadFileTables(str(out / "leads"), str(out / "report"))
        clean_landed_files(spark, str(tmp_path / "landing"), tables, str(out / "ckpt"), max_bytes=max_bytes)
        assert results(spark, tables) == (sorted(KEPT, key=str), REPORT)
        assert tables.read_report(spark).select("batch_id").distinct().count() == batches
