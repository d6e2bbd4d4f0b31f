"""The command-line runner saves a job's result as Parquet."""

import os
import tempfile

from tally.cli import find_job, main


def test_cli_runs_a_job(spark):
    out = tempfile.mkdtemp(prefix="tally-cli-") + "/teams"
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    main(["team_score", base, out])
    assert spark.read.parquet(out).count() == find_job("team_score")(spark, base).count()


def test_cli_passes_parameters(spark):
    out = tempfile.mkdtemp(prefix="tally-cli-") + "/top"
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    main(["top_users_overall", base, out, "--param", "k=3"])
    assert spark.read.parquet(out).count() == 3
