import os

import pyarrow as pa

from cairn.llm.words import slices


def resident() -> int:
    with open("/proc/self/statm") as file:
        return int(file.read().split()[1]) * os.sysconf("SC_PAGE_SIZE")


def test_freed_memory_goes_back_to_the_system():
    texts, before = pa.array(["a b"] * 10), resident()
    held = [pa.array(range(3_000)).cast(pa.int32()) for _ in range(10_000)]  # 120 MB in small blocks
    assert resident() - before > 100e6
    del held
    assert [len(piece) for _, piece in slices(texts)] == [10]
    assert resident() - before < 60e6
