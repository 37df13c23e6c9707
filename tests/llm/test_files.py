"""Tests for atomic file writes under task failures and retries, and for size-based slicing."""

import numpy as np
import pytest

from careframe.llm.files import creating, open_input_stream
from careframe.llm.workers import slice_by_size


def test_file_is_visible_only_after_successful_write(tmp_path):
    uri = (tmp_path / "shard").as_uri()
    with pytest.raises(InterruptedError), creating(uri) as stream:
        stream.write(b"half")
        raise InterruptedError
    assert all(path.name.startswith(".") for path in tmp_path.iterdir())
    for _ in range(2):
        with creating(uri) as stream:
            stream.write(b"whole")
    assert open_input_stream(uri).read() == b"whole"


def test_slice_by_size_splits_at_size_limit_and_covers_all_items():
    batches = slice_by_size(np.array([0, 4, 6, 1, 25, 0, 10]), 10)
    assert [(batch.start, batch.stop) for batch in batches] == [
        (0, 3),
        (3, 4),
        (4, 5),
        (5, 7),
    ]
