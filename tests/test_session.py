import zipfile
import io

from weft.session import filesystem_for, new_work_path, work_dir


def test_filesystem_for_paths():
    assert filesystem_for("file:/tmp/a/b")[1] == "/tmp/a/b"
    assert filesystem_for("file:///tmp/a")[1] == "/tmp/a"
    assert filesystem_for("/tmp/x")[1] == "/tmp/x"


def test_work_paths_are_fresh(spark):
    base = work_dir(spark)
    a, b = new_work_path(spark, "job"), new_work_path(spark, "job")
    assert a != b and a.startswith(base) and b.startswith(base)
