import pytest

from tests.llm.corpora import make_mixed_texts, write_corpus
from tillhouse.llm.corpus import configure_session


@pytest.fixture(scope="session")
def spark(spark):
    configure_session(spark)
    return spark


@pytest.fixture(scope="session")
def mixed_dir(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("mixed"), make_mixed_texts())


@pytest.fixture(scope="session")
def no_documents_dir(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("no_documents"), [])


@pytest.fixture(params=["mixed", "sf0.001"])
def corpus_dir(request, mixed_dir) -> str:
    if request.param == "mixed":
        return mixed_dir
    return str(request.getfixturevalue("data_root") / request.param)
