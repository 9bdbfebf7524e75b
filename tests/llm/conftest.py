import pyarrow.parquet as pq
import pytest

from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    make_documents_df,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with nulls, empty and very long texts, duplicate ids, a duplicate row, and conflicting column names."""
    return with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_documents_df(spark, [])


@pytest.fixture(scope="session")
def corpus(medium_data):
    """The medium dataset's documents left-joined to their labels, as a pandas DataFrame indexed by ``doc_id``."""
    docs, labels = (
        pq.read_table(f"{medium_data}/{name}.parquet").to_pandas()
        for name in ("documents", "labels")
    )
    return docs.merge(labels, how="left").set_index("doc_id").sort_index()
