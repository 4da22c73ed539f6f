"""What a micro-batch writes."""

from tickstar.streaming.ticks_stream import _write_partial


def test_a_batch_that_runs_again_without_rows_replaces_what_it_wrote(spark, tmp_path):
    path = str(tmp_path / "partials")
    _write_partial(spark.range(3), 0, path)
    _write_partial(spark.range(5), 1, path)
    _write_partial(spark.range(0), 1, path)
    rows = spark.read.schema("id long, batch_id long").parquet(path)
    assert sorted(map(tuple, rows.collect())) == [(0, 0), (1, 0), (2, 0)]
