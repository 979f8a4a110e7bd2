"""Text-feature jobs against their expected-result SQL."""

import os

import pytest

from staywise.plans import modeling as jobs
from staywise.plans import text_sql as sql
from tests.oracle import assert_same

CASES = {
    "text_documents": (jobs.run_text_documents, sql.TEXT_DOCUMENTS_SQL),
    "tokenize": (jobs.run_tokenize, sql.TOKENIZE_SQL),
    "lemmatize": (jobs.run_lemmatize, sql.LEMMATIZE_SQL),
    "lookup_vectors": (jobs.run_lookup_vectors, sql.LOOKUP_VECTORS_SQL),
    "mean_pool": (jobs.run_mean_pool, sql.MEAN_POOL_SQL),
    "mean_pool_skip": (jobs.run_mean_pool_skip, sql.MEAN_POOL_SKIP_SQL),
    "to_vectors": (jobs.run_to_vectors, sql.TO_VECTORS_SQL),
    "embed_features": (jobs.run_embed_features, sql.EMBED_FEATURES_SQL),
    "assemble_features": (jobs.run_assemble_features, sql.ASSEMBLE_FEATURES_SQL),
}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, root, folder_name, name):
    folder = os.path.join(root, folder_name)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} not present")
    run, statement = CASES[name]
    assert_same(run(spark, folder), folder, statement, places=5)
