import pytest

from flagfall.llm.common import packets


@pytest.fixture(scope="session")
def data_dir(sample_tables) -> str:
    return str(sample_tables / "sf0.01")


@pytest.fixture(params=["direct", "relayed"])
def either_routing(request, monkeypatch) -> None:
    """Run a test twice: with direct packet routing, and with enough buckets to force relaying, as on a large corpus."""
    if request.param == "relayed":
        monkeypatch.setattr(packets, "ENTRIES_PER_BUCKET", 20)
        monkeypatch.setattr(packets, "PACKETS_PER_BATCH", 7)
