"""Every query with a SQL statement returns the same rows as that statement, on the
smallest tables and on the copy with nulls, repeated rows and repeated keys.

Queries that store the graph must refuse tables whose node keys repeat, so on such tables
they are expected to fail before writing instead."""

import os

import pytest

from tests.compare import assert_same
from tests.conftest import data_root
from vocabgraph.plans import queries, reference_sql, reference_sql_names
from vocabgraph.sources.graph_store import DuplicateKeyError

FOLDERS = [f for f in ("sf0.001", "odd") if os.path.isdir(os.path.join(data_root(), f))] or ["sf0.001"]
TABLE_QUERIES = [n for n in reference_sql_names() if hasattr(queries, n)]
STORING = {"graph_build_from_tables", "graph_clear", "graph_load_from_extract", "graph_validation_report"}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", TABLE_QUERIES)
def test_query_matches_sql(spark, name, folder):
    path = os.path.join(data_root(), folder)
    if name in STORING and queries.duplicate_keys(spark, path).count() > 0:
        with pytest.raises(DuplicateKeyError):
            getattr(queries, name)(spark, path).collect()
        return
    assert_same(getattr(queries, name)(spark, path), reference_sql(name), path)
