"""The command-line runner lists the jobs and writes a job's result as Parquet."""

import tempfile

from kestrel.__main__ import available_jobs, main


def test_list_and_run(spark, sf001, capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split("\n")
    assert len([line for line in listed if line.strip()]) == len(available_jobs())
    out = tempfile.mkdtemp(prefix="cli-") + "/segments"
    assert main(["segment_revenue", sf001, out]) == 0
    rows = spark.read.parquet(out).collect()
    assert sorted(r.segment for r in rows) == ["AUTOMOBILE", "BUILDING", "FURNITURE", "HOUSEHOLD", "MACHINERY"]
