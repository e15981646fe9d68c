from math import isqrt

import numpy as np

from marketspark.llm import census
from marketspark.llm.arrays import to_byte_buffers, row_sums
from marketspark.sources.workspace import ScratchTables
from tests.support import assert_rows, frame


def test_relayed_shuffle_matches_direct_counts_with_fewer_messages(spark, monkeypatch):
    values = np.random.default_rng(0).integers(0, 2000, (3000, 100), np.uint16)
    rows = [
        (doc_id, 0, doc_values.tobytes()) for doc_id, doc_values in enumerate(values)
    ]
    docs_df = frame(spark, "doc_id long, version long, text binary", rows)
    expected = list(enumerate(np.bincount(values.ravel())[values].sum(axis=1).tolist()))
    n_blocks = 150
    message_counts = []
    original_shuffle = census.dealt

    def extract_keys(block):
        block_keys = to_byte_buffers(block["text"])[0].view(np.uint16)
        return block_keys, np.zeros(len(block_keys), np.uint32)

    def sum_counts(block, lookup):
        data, offsets = to_byte_buffers(block["text"])
        return block["doc_id"], row_sums(
            lookup(data.view(np.uint16)).counts, offsets // 2
        )

    def shuffle_spy(messages, keys, n_groups):
        if "bucket" in messages.columns:
            message_counts.append(messages.count())
        return original_shuffle(messages, keys, n_groups)

    monkeypatch.setattr(census, "dealt", shuffle_spy)
    monkeypatch.setattr(census, "BLOCK_BYTES", len(rows) * 264 // n_blocks)
    for direct_blocks in (n_blocks, 10):
        monkeypatch.setattr(census, "DIRECT_BLOCKS", direct_blocks)
        with ScratchTables() as scratch:
            assert_rows(
                census.with_census(
                    docs_df, extract_keys, sum_counts, "id long, n long", scratch
                ),
                expected,
            )
    direct_count, *relayed_counts = message_counts
    assert direct_count > 0.9 * n_blocks**2 and max(relayed_counts) <= n_blocks * (
        isqrt(n_blocks) + 1
    )
