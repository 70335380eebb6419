"""Session helpers: the shared work folder, concurrent actions and path probes."""

import pytest

from clubhouse.session import new_output_dir, run_concurrently, work_root
from clubhouse.sources.tables import path_exists


def test_run_concurrently_keeps_order_and_raises(spark):
    assert run_concurrently([lambda i=i: spark.range(i).count() for i in range(5)]) == [0, 1, 2, 3, 4]

    def boom():
        raise ValueError("made-up failure for the test")

    with pytest.raises(ValueError):
        run_concurrently([lambda: 1, boom, lambda: 3])


def test_output_folders_are_new_and_under_the_work_root(spark, tmp_path):
    root = work_root(spark)
    a, b = new_output_dir(spark, "job"), new_output_dir(spark, "job")
    assert a != b and a.startswith(root) and not path_exists(spark, a)
    assert path_exists(spark, str(tmp_path)) and not path_exists(spark, str(tmp_path / "missing"))
