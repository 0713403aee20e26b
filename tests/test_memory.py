"""Tests that freed memory is released to the operating system."""

import re
from pathlib import Path

from quietdesk.runtime.memory import release_unused_memory


def get_resident_memory_mb():
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        / 1024
    )


def test_releases_freed_memory_from_fragmented_heap():
    blocks = [b"x" * (100_000 + n) for n in range(2000)]
    del blocks[::2]
    rss_before_mb = get_resident_memory_mb()
    release_unused_memory()
    assert rss_before_mb - get_resident_memory_mb() > 50
