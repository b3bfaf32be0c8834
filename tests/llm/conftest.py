import pytest

from tests.llm.made_up import make_edge_case_corpus, write_documents


@pytest.fixture(scope="session", params=["odd", "empty"])
def corpus(request, tmp_path_factory):
    """Return `(doc_id, text)` pairs and a directory containing them as the `documents` table."""
    rows = make_edge_case_corpus() if request.param == "odd" else []
    return rows, write_documents(tmp_path_factory.mktemp("corpus"), rows)
