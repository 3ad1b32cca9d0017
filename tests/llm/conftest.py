import pytest

from shelfledger.operators import joins


@pytest.fixture(autouse=True)
def few_rows_make_a_hot_key(monkeypatch):
    """Lower the hot-key threshold to three rows so small inputs exercise skew handling when broadcasts are off."""
    monkeypatch.setattr(joins, "_SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(joins, "_MIN_SAMPLED_ROWS", 3)
