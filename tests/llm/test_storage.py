"""Where tasks write plain files, given the storage that the session uses."""

from __future__ import annotations

import pyarrow.fs as pafs

from cellar.llm.storage import file_system, qualified


def test_paths_without_a_scheme_belong_to_the_default_file_system(spark):
    """No server is asked: the address is invented, and only names are put together."""
    assert file_system(qualified(spark, "/a/b c")) == (pafs.LocalFileSystem(), "/a/b c")
    conf = spark._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    conf.set("fs.defaultFS", "hdfs://localhost:8020")
    try:
        assert qualified(spark, "/a/b") == "hdfs://localhost:8020/a/b"
        assert qualified(spark, "hdfs:/a/b") == "hdfs://localhost:8020/a/b"
        assert qualified(spark, "file:/a/b") == "file:/a/b"
    finally:
        conf.set("fs.defaultFS", before)
