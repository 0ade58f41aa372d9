"""Tests for the library. All ids, names, numbers and conversations in them are synthetic."""

import pytest

pytest.register_assert_rewrite("tests.helpers")
