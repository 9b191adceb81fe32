"""Test scratch paths, broadcast thresholds, scan pruning and concurrent actions."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import MANY_SMALL_TASKS_CONF, settings
from tractwise.operators.lineage import broadcast_if_small, new_scratch_path
from tractwise.plans.socioeconomic.indicators import census_race
from tractwise.session import run_together


def make_fake_session(
    master: str, configured_dir: str | None, current_dir: str | None = None
) -> SimpleNamespace:
    """Build a fake SparkSession, since no cluster is available in tests."""
    checkpoint_dirs = [current_dir]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=lambda path: checkpoint_dirs.append(
            f"{path}/app-{len(checkpoint_dirs)}"
        ),
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": configured_dir}
    )


@pytest.mark.parametrize("current", [None, "file:/elsewhere/app"])
def test_scratch_paths_reuse_configured_checkpoint_dir(current):
    session = make_fake_session("yarn", "hdfs://nn/shared", current)
    paths = {new_scratch_path(session, "work") for _ in range(2)}
    assert len(paths) == 2 and all(
        path.startswith("hdfs://nn/shared/app-1/") for path in paths
    )


def test_falls_back_to_temp_dir_only_in_local_mode():
    assert (
        Path(new_scratch_path(make_fake_session("local[2]", None), "work"))
        .parents[1]
        .is_dir()
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(make_fake_session("yarn", None), "work")


@pytest.mark.parametrize(("rows", "broadcast"), [(10, True), (11, False)])
def test_broadcasts_only_within_size_threshold(spark, capsys, rows, broadcast):
    with settings(spark, MANY_SMALL_TASKS_CONF):
        spark.range(99).join(
            broadcast_if_small(spark.range(rows), max_bytes=80), "id"
        ).explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == broadcast


def test_indicator_query_pushes_down_theme_filter_and_prunes_columns(
    spark, sample_data, capsys
):
    census_race(spark, str(sample_data / "sf0.001")).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "EqualTo(tema,cor_ou_raca)" in plan
        and "v01317" in plan
        and "v00111" not in plan
    )
    assert plan.count("hashpartitioning") == 1


def test_failed_action_does_not_cancel_concurrent_actions(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_together(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]
