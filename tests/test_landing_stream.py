import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from ledgerlake.plans import jobs
from ledgerlake.session import new_run_dir
from ledgerlake.streaming import landing_stream


def _split_listing(spark, src, parts):
    """The stored tables with the landing listing split into files in modification order."""
    out = tempfile.mkdtemp(prefix="ledgerlake-listing-")
    listing = spark.read.parquet(os.path.join(src, "landing_files.parquet"))
    for i, part in enumerate(listing.randomSplit([1.0] * parts, seed=7)):
        part.write.parquet(os.path.join(out, "landing_files.parquet", f"part={i:03d}"))
    for name in ("company_raw", "family_raw", "run_ledger"):
        os.symlink(os.path.join(src, f"{name}.parquet"), os.path.join(out, f"{name}.parquet"))
    return out


def test_archive_moves_landed_files_only(spark):
    # A made-up landing folder: a good file, a resend of the same key with a larger name,
    # a badly named file and an empty file.
    files_root = tempfile.mkdtemp(prefix="ledgerlake-files-")
    os.makedirs(os.path.join(files_root, "landing"))
    bodies = {
        "acme_data_blocks_20260101.json": '[{"duns": "000000001", "primaryName": "Acme"}]',
        "acme_data_blocks_20260101_v2.json": '{"duns": "000000001", "primaryName": "Acme 2"}',
        "notes.json": "{}",
        "beta_family_tree_20260102.json": "",
    }
    rows = []
    for i, (name, body) in enumerate(bodies.items()):
        with open(os.path.join(files_root, "landing", name), "w") as fh:
            fh.write(body)
        rows.append((f"landing/{name}", name, dt.datetime(2026, 1, 3, 0, i), len(body.encode()), body))
    tables = tempfile.mkdtemp(prefix="ledgerlake-tables-")
    spark.createDataFrame(rows, "path string, file_name string, modified_at timestamp, size_bytes bigint, content string").write.parquet(
        os.path.join(tables, "landing_files.parquet")
    )
    root = new_run_dir(spark, "test-archive")
    got = landing_stream.stream_land_and_archive(spark, tables, root=root, files_root=files_root)
    landed = sorted((r.file_name, r.position, r.malformed) for r in got.collect())
    assert landed == [("acme_data_blocks_20260101.json", 0, False), ("beta_family_tree_20260102.json", 0, True)]
    assert sorted(os.listdir(os.path.join(files_root, "processed"))) == [
        "acme_data_blocks_20260101.json",
        "beta_family_tree_20260102.json",
    ]
    assert sorted(os.listdir(os.path.join(files_root, "landing"))) == ["acme_data_blocks_20260101_v2.json", "notes.json"]


def test_landing_from_a_real_folder(spark):
    from ledgerlake.sources import landing as lf

    # A made-up landing folder with a sub-folder, a space and a plus in names, and a non-JSON file.
    files_root = tempfile.mkdtemp(prefix="ledgerlake-folder-")
    landing = os.path.join(files_root, "landing")
    os.makedirs(os.path.join(landing, "old"))
    bodies = {
        "my co+x_data_blocks_20260101.json": '[{"duns": "000000007"}, {"duns": "000000008"}]',
        "old/acme_data_blocks_20260101.json": '{"duns": "000000009"}',
        "acme_data_blocks_20260102.txt": '{"duns": "000000010"}',
    }
    for rel, body in bodies.items():
        with open(os.path.join(landing, rel), "w") as fh:
            fh.write(body)
    listing = lf.listing_from_folder(spark, landing)
    paths = sorted(r.path for r in listing.collect())
    assert paths == [
        "landing/acme_data_blocks_20260102.txt",
        "landing/my co+x_data_blocks_20260101.json",
        "landing/old/acme_data_blocks_20260101.json",
    ]
    lake = jobs.Lake(spark, new_run_dir(spark, "test-folder"))
    landed = sorted((r.company_name, r.file_name, r.position, r.duns) for r in jobs.land(lake, listing).collect())
    assert landed == [
        ("my co+x", "my co+x_data_blocks_20260101.json", 0, "000000007"),
        ("my co+x", "my co+x_data_blocks_20260101.json", 1, "000000008"),
    ]
    # The nightly job on a lake with no seed tables: nothing new lands, both documents are quarantined
    # (they lack the required names), and the tables read back empty but typed.
    jobs.nightly(lake, listing)
    assert lake.quarantine("data_blocks").count() == 2
    assert lake.table("company_data").count() == 0
    assert lake.mart().count() == 0
    assert jobs.pending_loads(lake, jobs.COMPANY).count() == 0


def _listing_of(spark, *names):
    """Made-up listing rows, each with one complete company document named after its file."""
    doc = (
        '{"duns": "000000001", "primaryName": "%s", "registeredName": "A", "primaryAddress": {"addressCountry": {"name": "X"},'
        ' "addressRegion": {"name": "Y"}, "streetAddress": {"line1": "Z"}}}'
    )
    rows = [(f"landing/{n}", n, dt.datetime(2026, 1, 3), 1, doc % n) for n in names]
    return spark.createDataFrame(rows, "path string, file_name string, modified_at timestamp, size_bytes bigint, content string")


LARGER, SMALLER = "acme_data_blocks_20260101_v2.json", "acme_data_blocks_20260101.json"


def test_a_batch_stopped_after_any_ledger_entry_is_completed_by_its_rerun(spark, monkeypatch):
    append = jobs.Lake.append_ledger
    for stop_after in (1, 2, 3):
        lake = jobs.Lake(spark, new_run_dir(spark, "test-stops"))
        landing_stream.land_batch(lake, _listing_of(spark, LARGER))
        done = []

        def stopping(self, entries):
            append(self, entries)
            done.append(1)
            if len(done) == stop_after:
                raise RuntimeError("stopped")

        monkeypatch.setattr(jobs.Lake, "append_ledger", stopping)
        try:
            landing_stream.land_batch(lake, _listing_of(spark, SMALLER))
        except RuntimeError:
            pass
        monkeypatch.setattr(jobs.Lake, "append_ledger", append)
        landing_stream.land_batch(lake, _listing_of(spark, SMALLER))
        assert [r.file_name for r in landing_stream.stream_landed_documents(lake).collect()] == [SMALLER]


def test_a_replaced_file_leaves_promoted_tables_with_the_next_promotion(spark):
    lake = jobs.Lake(spark, new_run_dir(spark, "test-replaced"))
    other = "beta_data_blocks_20260101.json"
    landing_stream.land_batch(lake, _listing_of(spark, LARGER, other))
    jobs.promote(lake, jobs.COMPANY, build_mart=True)
    landing_stream.land_batch(lake, _listing_of(spark, SMALLER))
    jobs.promote(lake, jobs.COMPANY, build_mart=True)
    assert sorted(r.primary_name for r in lake.table("company_data").collect()) == [SMALLER, other]
    assert jobs.pending_loads(lake, jobs.COMPANY).count() == 0


def test_landing_a_folder_moves_what_landed_once(spark):
    # Made-up files: special characters in a name, an empty file, one in a sub-folder, and a file whose move is blocked.
    files_root = tempfile.mkdtemp(prefix="ledgerlake-folder-")
    bodies = {
        "landing/a %20+b_data_blocks_20260101.json": '[{"duns": "1", "extra": null}, {"x": 2}]',
        "landing/empty_family_tree_20260101.json": "",
        "landing/old/empty_family_tree_20260101.json": "{}",
        "landing/stuck_data_blocks_20260101.json": "{}",
        "processed/stuck_data_blocks_20260101.json": "{}",
    }
    for path, body in bodies.items():
        os.makedirs(os.path.dirname(os.path.join(files_root, path)), exist_ok=True)
        with open(os.path.join(files_root, path), "w") as fh:
            fh.write(body)
    lake = jobs.Lake(spark, new_run_dir(spark, "test-land-folder"))
    got = {r.path: (r.final_path, r.documents, r.fields) for r in jobs.land_folder(lake, files_root).collect()}
    stays = "landing/old/empty_family_tree_20260101.json"
    stuck = "landing/stuck_data_blocks_20260101.json"
    assert got == {
        "landing/a %20+b_data_blocks_20260101.json": ("processed/a %20+b_data_blocks_20260101.json", 2, ["duns", "extra", "x"]),
        "landing/empty_family_tree_20260101.json": ("processed/empty_family_tree_20260101.json", 1, []),
        stays: (stays, 0, []),
        stuck: (stuck, 1, []),
    }
    failed = lake.own_ledger().where("activity = 'archive' AND status = 'FAILED'").collect()
    assert [r.file_name for r in failed] == ["stuck_data_blocks_20260101.json"]
    again = {r.path: r.final_path for r in jobs.land_folder(lake, files_root).collect()}
    assert again == {stays: stays, stuck: stuck}
