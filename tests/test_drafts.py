import posixpath

import pyarrow as pa

from picturemill.sources import folders
from picturemill.sources.filesystem import working_folder
from tests.support.tables import read_files


def test_each_task_uses_separate_staging_directory(tmp_path, monkeypatch):
    staging_dirs = set()
    original_write = folders.write_file

    def record_write(filesystem, path, content):
        staging_dirs.add(posixpath.dirname(path))
        original_write(filesystem, path, content)

    monkeypatch.setattr(folders, "write_file", record_write)
    with working_folder(f"file:{tmp_path}/.drafts") as staging_root:
        for names in ("ab", "cd"):
            batch = pa.record_batch(
                {
                    "file_name": list(names),
                    "content": [b"1", b"2"],
                    "source": [None, None],
                }
            )
            list(folders._write_files(iter([batch]), f"file:{tmp_path}", staging_root))
    assert len(staging_dirs) == 2 and len(list(tmp_path.iterdir())) == 4
    assert read_files(tmp_path) == {"a": b"1", "b": b"2", "c": b"1", "d": b"2"}
