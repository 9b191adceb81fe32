"""Read published documents from the warehouse, falling back to the input tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.operators.merge import OUTCOME_COLUMN
from tractwise.plans.area_documents import AreaDocuments
from tractwise.sources.tables import Tables
from tractwise.sources.warehouse import Warehouse

SCHOOLS_TABLE = "escolas"


def published_areas(tables: Tables, warehouse: Warehouse | None) -> DataFrame:
    """Return the published area documents for all levels."""
    if warehouse is None:
        return tables.read("published_areas")
    return AreaDocuments(tables, warehouse).everything().drop(OUTCOME_COLUMN)


def published_schools(tables: Tables, warehouse: Warehouse | None) -> DataFrame:
    """Return the published school documents, each with a ``doc_id``.

    Documents inserted by a load get a negative surrogate ID, hashed from the school key so that
    it is stable across loads.
    """
    documents = warehouse.published(SCHOOLS_TABLE) if warehouse else None
    if documents is None:
        return tables.read("published_schools")
    surrogate_id = "xxhash64(escola_id_inep) | shiftleft(1L, 63)"
    return documents.withColumn("doc_id", F.expr(f"coalesce(doc_id, {surrogate_id})"))
