import os

import pytest

from cladewise.llm.queries import TOKENIZER_FILE


@pytest.fixture(scope="session")
def corpus(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}", False
        )
    return f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
