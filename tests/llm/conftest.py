import pytest

from stormcell.operators import joins


@pytest.fixture(params=["broadcast", "salted"])
def any_join(request, monkeypatch):
    """Run a test twice: once broadcasting small lookup tables, and once forcing salted joins."""
    if request.param == "salted":
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
