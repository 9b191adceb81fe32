"""Test that materializing an intermediate DataFrame leaves the session config unchanged."""

from tractwise.llm.scratch import _SHUFFLE_CLEANUP_CONF, _eager_shuffle_cleanup, store


def test_restores_shuffle_cleanup_conf_after_last_overlapping_context_exits(spark):
    assert spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "false"
    first = _eager_shuffle_cleanup(spark)
    second = _eager_shuffle_cleanup(spark)
    first.__enter__()
    second.__enter__()
    first.__exit__(None, None, None)
    assert spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "true"
    second.__exit__(None, None, None)
    assert store(spark.range(3)).count() == 3
    assert spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "false"
