from __future__ import annotations

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from eventide.operators.grouped import complete_groups


@settings(max_examples=200, deadline=None)
@given(
    keys=st.lists(st.integers(min_value=0, max_value=4), min_size=0, max_size=60),
    cuts=st.lists(st.integers(min_value=0, max_value=60), max_size=6),
)
def test_complete_groups_never_split_a_group(keys, cuts):
    keys = sorted(keys)
    frame = pd.DataFrame({"k": keys, "v": range(len(keys))})
    bounds = sorted({0, len(keys), *[c for c in cuts if c <= len(keys)]})
    batches = [frame.iloc[a:b] for a, b in zip(bounds, bounds[1:])]
    chunks = list(complete_groups(iter(batches), ["k"]))
    assert sum(len(c) for c in chunks) == len(keys)
    assert pd.concat(chunks, ignore_index=True)["v"].tolist() == list(range(len(keys))) if chunks else not keys
    seen = set()
    for chunk in chunks:
        groups = set(chunk["k"])
        assert not (groups & seen)
        seen |= groups
