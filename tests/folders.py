"""Where the test tables lie."""

import os


def data_root() -> str:
    """The folder named by TEST_DATA_DIR, which holds sf0.001, sf0.01 and odd."""
    return os.environ["TEST_DATA_DIR"].rstrip("/")
