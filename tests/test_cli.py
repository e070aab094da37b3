"""End-to-end tests for the command-line interface."""

import pytest

from carbontally.cli import main
from tests.builders import purchase, trip


def run(*args):
    return main([str(arg) for arg in args])


def test_missing_input_returns_nonzero_exit_code(spark, tmp_path):
    assert run("load-day", "2024-07-10", tmp_path, tmp_path / "warehouse") == 1
