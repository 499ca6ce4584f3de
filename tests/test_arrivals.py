"""Files that arrive in a real folder between two runs. All files are made up."""

import os
import tempfile

import pytest

from ledgerlake.plans.jobs import Lake
from ledgerlake.session import new_run_dir
from ledgerlake.streaming import landing_stream


def arrive(root, files):
    for path, text in files.items():
        os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
        with open(f"{root}/{path}", "w") as file:
            file.write(text)


def test_each_file_lands_once_and_moves_once(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="ledgerlake-arrivals-")
    lake, checkpoint = Lake(spark, new_run_dir(spark, "lake")), new_run_dir(spark, "checkpoint")
    run = lambda: landing_stream.land_arrivals(lake, root, checkpoint, max_files=1, whole_bytes=60)
    landed = lambda: sorted((r.company_name, r.position, r.duns, r.malformed) for r in landing_stream.stream_landed_documents(lake).collect())
    large = "[" + ",".join(f'{{"duns":"{i}"}}' for i in range(9)) + "]"
    arrive(root, {"landing/a +%20_data_blocks_20260101.json": '{"duns":"1"}', "landing/b_data_blocks_20260101.json": "", "landing/notes.txt": "x"})
    run()
    first = [("a +%20", 0, "1", False), ("b", 0, None, True)]
    assert landed() == first

    arrive(root, {"landing/c_data_blocks_20260101.json": '{"duns":"3"}', "landing/d_data_blocks_20260101.json": large})
    move_files = landing_stream.move_files

    def stop_after_moving(*args):
        yield from move_files(*args)
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(landing_stream, "move_files", stop_after_moving)
        with pytest.raises(Exception):
            run()
    for _ in range(2):
        run()
        assert landed() == [*first, ("c", 0, "3", False), *(("d", i, str(i), False) for i in range(9))]
    assert os.listdir(f"{root}/landing") == ["notes.txt"]
    assert len([f for f in os.listdir(f"{root}/processed") if not f.startswith(".")]) == 4
    done = lake.ledger().where("activity = 'land' AND status = 'SUCCESS'").groupBy("file_name").count().collect()
    assert len(done) == 4 and all(r["count"] == 1 for r in done)
