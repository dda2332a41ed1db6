"""Tests for the funnelworks library."""

import pytest

pytest.register_assert_rewrite("tests.support")
