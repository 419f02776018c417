"""Run folders come from the session's shared folder; cluster settings only fill gaps."""

from __future__ import annotations

from tradepulse import session, workspace


def test_run_folders_live_under_the_checkpoint_folder(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    a, b = workspace.run_folder(spark, "job"), workspace.run_folder(spark, "job")
    assert a != b
    assert a.startswith(root.rstrip("/") + "/tradepulse-runs/job-")


def test_cluster_settings_keep_chosen_values(spark):
    key, other = "spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = {k: spark.conf.get(k, None) for k in (key, other, *session.CLUSTER_SETTINGS)}
    try:
        spark.conf.set(key, "8")
        spark.conf.unset(other)
        applied = session.apply_cluster_settings(spark)
        assert key not in applied and spark.conf.get(key) == "8"
        assert applied.get(other) == "256m"
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
