"""Shared fixtures for the corpus tests."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from larder.llm.segments import DEFAULT_TOKENIZER_FILE, TOKENIZER_DIR_ENV_VAR
from larder.session import overridden


@pytest.fixture(scope="session")
def tokenizer_file() -> Path:
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        pytest.skip(
            f"{TOKENIZER_DIR_ENV_VAR} does not name the folder of the tokenizer files"
        )
    return Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_TOKENIZER_FILE)


@pytest.fixture(scope="session")
def library(tokenizer_file: Path) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_file))


@pytest.fixture
def tiny_batches(spark: SparkSession) -> Iterator[None]:
    """Reduce the Arrow batch size so that groups of rows span batch boundaries."""
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        yield
