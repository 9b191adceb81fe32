"""Test that merges read and write only the affected partitions of a published table."""

from pathlib import Path

import pytest

from tests.support import make_df, collect_by_key, records
from tractwise.operators.merge import FieldUpdateRules
from tractwise.plans.schools.publishing import patch_documents
from tractwise.sources.published import PublishedTable, get_state_partition
from tractwise.sources.tables import Tables


def list_data_files(warehouse, pattern: str = "**") -> set[Path]:
    return set(Path(warehouse.path("published")).glob(f"{pattern}/*.parquet"))


@pytest.fixture
def rename(spark, inputs, warehouse):
    """Seed a published table and return a function that upserts school names into it.

    The table has one school in each of three states, plus one whose keys span two states.
    """
    keys = [("25001", None), (None, " 26001"), ("29001", "29001"), ("25002", "29002")]
    inputs.add(
        "published_schools",
        [
            {"escola_id_inep": inep_id, "co_entidade": entity_code}
            for inep_id, entity_code in keys
        ],
    )

    def upsert_names(**names_by_id: str) -> dict:
        rows = [(key.strip("_"), name) for key, name in names_by_id.items()]
        updates_df = make_df(spark, "school_id string, escola_nome string", rows)
        rules = FieldUpdateRules(overwrite=["escola_nome"])
        patched_df = patch_documents(
            updates_df, rules, Tables(spark, inputs.path), warehouse
        )
        return patched_df.select("school_id", "outcome", "escola_nome")

    upsert_names()
    return upsert_names


def test_single_state_patch_reads_and_writes_one_partition(rename, warehouse):
    files_before = list_data_files(warehouse)
    other_state_files = list_data_files(warehouse, "*/part=2[69]/*")
    # Corrupt the other states' files during the patch so that any attempt to read them fails.
    original_contents = {file: file.read_bytes() for file in other_state_files}
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    patched_df = rename(_25001="New", _25003="Added")
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert {file.parts[-3] for file in list_data_files(warehouse) ^ files_before} == {
        "part=25"
    }
    assert sorted(patched_df.collect()) == [
        ("25001", "modified", "New"),
        ("25002", "kept", None),
        ("25003", "inserted", "Added"),
        ("26001", "kept", None),
        ("29001", "kept", None),
    ]


def test_rewrites_only_changed_partitions_and_cleans_up_old_versions(rename, warehouse):
    for name in "abc":
        rename(_25002=name, _26001=name, _29001=None)
        assert warehouse.report.figures["published/escolas"]["rewritten_parts"] == [
            "26",
            "other",
        ]
    assert len({file.parent for file in list_data_files(warehouse, "*/part=26/*")}) == 2
    names = [
        row["escola_nome"]
        for row in records(warehouse.published("escolas").sort("doc_id"))
    ]
    assert names == [None, "c", None, "c"]


def test_failure_before_commit_leaves_published_documents_unchanged(
    rename, warehouse, monkeypatch
):
    documents_before = collect_by_key(warehouse.published("escolas"), "doc_id")
    with monkeypatch.context() as patcher, pytest.raises(ZeroDivisionError):
        patcher.setattr(PublishedTable, "_commit", lambda *_: 1 / 0)
        rename(_25001="Lost", _27001="Lost")
    assert collect_by_key(warehouse.published("escolas"), "doc_id") == documents_before
    rename(_25001="Kept", _27002="Kept")
    named_df = warehouse.published("escolas").filter("escola_nome IS NOT NULL")
    assert sorted(named_df.select("escola_id_inep", "escola_nome").collect()) == [
        ("25001", "Kept"),
        ("27002", "Kept"),
    ]


def test_migrates_unpartitioned_version_and_allows_emptying_a_partition(
    spark, warehouse
):
    df = make_df(spark, "code string, outcome string", [("25", "kept"), ("26", "kept")])
    df.write.parquet(warehouse.path("published/things/version=1"))
    unpartitioned_df = warehouse.published("things").selectExpr(
        "*", "'kept' AS outcome"
    )
    assert (
        warehouse.publish(
            "things", unpartitioned_df, get_state_partition("code")
        ).count()
        == 2
    )
    warehouse.publish("things", df.limit(0), get_state_partition("code"), ["26"])
    assert records(warehouse.published("things")) == [{"code": "25"}]
