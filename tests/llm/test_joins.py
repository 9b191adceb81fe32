"""Tests for connected components, salted joins and DataFrame materialization."""

import random

from tests.llm.texts import reference_components
from tests.support import make_df
from tractwise.llm.components import connected_components
from tractwise.llm.joins import salted_join
from tractwise.llm.scratch import store
from tractwise.operators.relational import aggregate


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = (
        [(n, n + 1) for n in range(100)]
        + [(999, n) for n in range(500, 900)]
        + [(7, 7)]
    )
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(200)
    ]
    components = reference_components({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        make_df(spark, "a int, b int", edges + edges[:5])
    ).collect()
    assert sorted(actual) == sorted(
        (n, min(components[n])) for n in components if n != min(components[n])
    )


def test_salted_join_spreads_skewed_key_across_salts(spark):
    skewed_df = spark.range(30_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    key_counts_df = store(aggregate(skewed_df, ["key"], copies="count(*)"))
    salt_counts_df = aggregate(
        salted_join(skewed_df, key_counts_df, ["key"], "id"),
        ["key", "salt"],
        n="count(*)",
    )
    total_rows, max_rows_per_salt = salt_counts_df.selectExpr(
        "sum(n)", "max(n)"
    ).first()
    assert total_rows == 30_000 and max_rows_per_salt < 400


def test_store_writes_to_checkpoint_dir_and_preserves_spark_conf(spark):
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(conf_key)
    (file_path,) = store(spark.range(0, 3, 1, 1)).inputFiles()
    assert spark.sparkContext.getCheckpointDir().rpartition("/")[2] in file_path
    assert spark.conf.get(conf_key) == original_value
