from riskweave.__main__ import available, main


def test_lists_public_jobs(capsys):
    jobs = available()
    assert "safety_index" in jobs and "stream_safety_index" in jobs
    assert not any(name.startswith("_") for name in jobs)
    assert main(["--list"]) == 0
    assert "safety_index" in capsys.readouterr().out


def test_runs_a_job_into_a_folder(spark, small_dir, scratch):
    assert main(["risk_levels", small_dir, "--out", scratch + "/levels"]) == 0
    got = [r[0] for r in spark.read.parquet(scratch + "/levels").collect()]
    assert sorted(got) == sorted(set(got)) and set(got) <= {"Low", "Moderate", "High", "Critical"}
