"""Landing keeps every row, whatever the size of a task, and publishes whole files only."""

import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidemark.sources.landing import _runs, land_lines, writing_tasks


def lines(spark, files, each):
    rows = spark.range(files * each)
    name = F.format_string("order_events/day/%05d.json", F.floor(F.col("id") / each))
    return rows.select(name.alias("source_file"), (F.col("id") % each + 1).alias("line_no"), F.format_string('{"n":%d}', F.col("id")).alias("line"))


@pytest.mark.parametrize(("files", "each"), [(1, 25_000), (1000, 30)])
def test_large_tasks_land_in_full(spark, tmp_path, files, each):
    done = land_lines(lines(spark, files, each), f"file://{tmp_path}").collect()
    assert [(r.written, r.files) for r in done] == [(True, files)]
    names = sorted(os.listdir(tmp_path / "order_events/day"))
    assert len(names) == files and not any(n.startswith(".") for n in names)
    landed = [line for n in names for line in (tmp_path / "order_events/day" / n).read_text().splitlines()]
    assert landed == [f'{{"n":{i}}}' for i in range(files * each)]


def test_a_dead_task_leaves_no_partial_file_and_files_are_never_replaced(spark, tmp_path):
    # Made up for the test: what a task that died halfway leaves, and a file that landed before.
    (tmp_path / "order_events/day").mkdir(parents=True)
    (tmp_path / "order_events/day/.00000.json.dead").write_text('{"n":')
    (tmp_path / "order_events/day/00001.json").write_text("old\n")
    done = land_lines(lines(spark, 2, 3), str(tmp_path)).collect()
    assert {r.written: r.files for r in done} == {True: 1, False: 1}
    assert (tmp_path / "order_events/day/00000.json").read_text().count("\n") == 3
    assert (tmp_path / "order_events/day/00001.json").read_text() == "old\n"


def test_other_file_systems_are_refused(spark):
    with pytest.raises(ValueError):
        land_lines(lines(spark, 1, 1), "s3://bucket/landing")


def test_tasks_follow_the_rows_once_files_are_large():
    assert writing_tasks(1, 10**9) == 1  # one file cannot be shared
    assert writing_tasks(80_000, 80_000) == 40
    assert writing_tasks(80_000, 200_000_000) == 1000


def test_files_are_whole_when_batches_cut_them(spark, tmp_path):
    """Lines are made up for the test. Batches of three rows end within files; a row without a file is left out."""
    names = ["a.json", "a.json", "b/c.json", "b/c.json", "b/c.json", "b/c.json", "b/c.json", "d.json", None]
    rows = [(name, i, f"line {i} é茶" if i % 4 else "") for i, name in enumerate(names)]
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "3")
    try:
        land_lines(spark.createDataFrame(rows, "source_file string, line_no int, line string"), str(tmp_path))
    finally:
        spark.conf.set(size, before)
    for name in {"a.json", "b/c.json", "d.json"}:
        assert (tmp_path / name).read_text() == "".join(f"{line}\n" for file, _, line in rows if file == name)


def test_runs_of_equal_names():
    assert list(_runs(pa.array(["a", "a", None, "b", "a"]))) == [("a", 0, 2), ("b", 3, 4), ("a", 4, 5)]
    assert list(_runs(pa.array([], pa.string()))) == []
