"""Test that a task merges fragments in bounded batches, regardless of their count or length."""

import numpy as np
import pyarrow as pa
import pytest

from cladewise.operators import assembly
from cladewise.operators.assembly import NO_LINK


@pytest.mark.parametrize(
    ("n_pairs", "n_letters", "per_batch"), [(20_000, 1000, 501), (4, 5e6, 1)]
)
def test_batches_are_bounded_and_keep_linked_fragments_together(
    n_pairs, n_letters, per_batch
):
    ids = np.arange(2 * n_pairs)
    fragments = pa.table(
        {
            "first": ids,
            "last": ids,
            "before": np.where(ids % 2, ids - 1, NO_LINK),
            "after": np.where(ids % 2, NO_LINK, ids + 1),
            "support": np.ones_like(ids),
            "letters": ["A" * int(n_letters)] * len(ids),
            "meeting_point": ids // 2,
        }
    )
    merged = list(
        assembly._merge_partition_fragments(iter(fragments.to_batches(per_batch)), 30)
    )
    assert pa.concat_batches(merged)["support"].to_pylist() == [2] * n_pairs
    assert max(batch.nbytes for batch in merged) < fragments.nbytes / 3
