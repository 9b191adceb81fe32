"""Load downloaded files into the ``landed_files`` table, which all ingest jobs read."""

from tractwise.functions.sql import literal
from tractwise.operators.lineage import observed
from tractwise.operators.ranking import with_running_total
from tractwise.operators.relational import project
from tractwise.report import validate_choices
from tractwise.sources.tables import Tables

# Required labels for each file kind. Without them, no ingest job would pick up the file.
FILE_KINDS = {
    "school_census": (),
    "indicator_sheet": ("dataset",),
    "census_theme": ("level", "dataset"),
    "boundary": ("level", "state"),
    "postal": (),
}


def land(
    tables: Tables,
    pattern: str,
    kind: str,
    level: str | None = None,
    dataset: str | None = None,
    state: str | None = None,
) -> int:
    """Append the raw bytes of the files matching a glob pattern and return the file count.

    New files get higher IDs than all existing ones, so re-landing a path supersedes its old version.
    """
    validate_choices("kind", [kind], FILE_KINDS)
    provided_labels = {"level": level, "dataset": dataset, "state": state}
    if missing_labels := [
        label for label in FILE_KINDS[kind] if not provided_labels[label]
    ]:
        raise ValueError(f"A {kind} file needs its {' and '.join(missing_labels)}.")
    (max_file_id,) = (
        tables.optional("landed_files").selectExpr("coalesce(max(file_id), 0)").first()
    )
    files = (
        tables.spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(pattern)
    )
    sort_keys = ["modificationTime", "path"]
    row_numbers = with_running_total(
        files.selectExpr(*sort_keys), [], sort_keys
    ).selectExpr("path", "running")
    label_columns = {"kind": kind, "nivel": level, "dataset": dataset, "uf": state}
    rows, observation = observed(
        project(
            files.join(row_numbers, "path"),
            file_id=f"running + {max_file_id}",
            file_path="path",
            **{
                name: f"string({literal(value)})"
                for name, value in label_columns.items()
            },
            modified_at="modificationTime",
            content="content",
        )
    )
    rows.write.parquet(tables.path("landed_files"), "append")
    return observation.get["rows"]
