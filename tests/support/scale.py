"""Lower the size thresholds so that small inputs exercise the code paths for large, skewed data."""

from textkin import storage
from textkin.operators import clusters, lookalikes, ordering, skew, word_sets


def force_large_data_paths(monkeypatch):
    monkeypatch.setattr(storage, "BYTES_PER_TASK", 1)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "TILE_ROWS", 3)
    monkeypatch.setattr(skew, "LOOKUP_ROWS", 3)
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 5)
    monkeypatch.setattr(skew, "MAX_FILTER_KEYS", 0)
    monkeypatch.setattr(ordering, "MAX_TOP_ROWS", 1)
    monkeypatch.setattr(lookalikes, "WORTHWHILE_PAIRS", 0)
    monkeypatch.setattr(clusters, "CROWDED_BUCKET", 2)
    monkeypatch.setattr(word_sets, "MAX_IDLE_MATES", 1)
