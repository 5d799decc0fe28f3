import os

import pytest

from etalage.llm.packaging import share_package


@pytest.fixture(scope="session", autouse=True)
def package_on_executors(spark):
    share_package(spark)


@pytest.fixture(scope="session")
def tokenizers() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def table(spark, texts, extra="x"):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, extra, 1, None) for i, t in texts],
                                 "doc_id bigint, text string, class_id string, passages int, lang string")
