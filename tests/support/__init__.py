"""Shared test utilities: brute-force references, synthetic tables and result comparison helpers."""

import pytest

pytest.register_assert_rewrite("tests.support.results")
