"""Executor-side step of itemset hiding: restore removed items to a batch of baskets.

A *cell* is a (basket, missing item) pair. A *claim* is a request to restore the cells that would
complete an itemset in a basket.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from basketweave.operators.blocks import as_column, to_padded_matrix, iter_blocks

_CODES_TYPE = pa.list_(pa.int32())
# Each row describes either a basket that was not fully restored or an itemset.
OUTCOME_SCHEMA = pa.schema(
    {
        "basket_id": pa.int64(),
        "codes": _CODES_TYPE,
        "missing": _CODES_TYPE,
        "lost": _CODES_TYPE,
        "n_claims": pa.int64(),
        "set_id": pa.int64(),
        "admitted": pa.int64(),
    }
)


def resolve_claims(baskets: pa.Table, itemsets: pa.Table, n_codes: int) -> pa.Table:
    """Restore ``missing`` codes to baskets in ``turn`` order, up to each itemset's ``quota``.

    A rejected code is marked ``lost`` if restoring it alone would complete an itemset whose total
    capacity (``room``) is exhausted.
    """
    if not len(itemsets):
        return pa.Table.from_batches([], OUTCOME_SCHEMA)
    baskets = baskets.sort_by([("turn", "ascending"), ("basket_id", "ascending")])
    quota, capacity = (
        np.from_dlpack(itemsets[name].combine_chunks()) for name in ("quota", "room")
    )
    missing = baskets["missing"].combine_chunks()
    matrix = to_padded_matrix(itemsets["set"].combine_chunks())
    cell_basket_idx = np.repeat(
        np.arange(len(baskets)), np.from_dlpack(missing.value_lengths())
    )
    cell_keys = np.sort(
        cell_basket_idx * (n_codes + 1) + np.from_dlpack(missing.flatten())
    )

    itemset_idx, basket_idx = _match_sets_to_baskets(baskets, matrix, n_codes)
    required_keys = basket_idx[:, None] * (n_codes + 1) + matrix[itemset_idx]
    positions = np.searchsorted(cell_keys, required_keys).clip(max=len(cell_keys) - 1)
    is_missing = cell_keys[positions] == required_keys
    is_claim = is_missing.any(axis=1)
    itemset_idx = itemset_idx[is_claim]
    sizes = is_missing.sum(axis=1)[is_claim]
    cells = positions[is_missing]

    rejected, admitted = _allocate_quota(
        itemset_idx, sizes, cells, quota, len(cell_keys)
    )
    n_rejected = np.add.reduceat(rejected[cells], np.cumsum(sizes) - sizes)
    lost = np.zeros(len(cell_keys), bool)
    lost[
        cells[np.repeat((n_rejected == 1) & (admitted == capacity)[itemset_idx], sizes)]
    ] = True

    def group_codes_by_basket(mask: np.ndarray) -> pa.ListArray:
        offsets = np.searchsorted(
            cell_basket_idx[mask], np.arange(len(baskets) + 1)
        ).astype(np.int32)
        codes = (cell_keys[mask] % (n_codes + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(as_column(offsets), as_column(codes))

    basket_outcomes = (
        baskets.select(["basket_id", "codes"])
        .append_column("missing", group_codes_by_basket(rejected & ~lost))
        .append_column("lost", group_codes_by_basket(rejected & lost))
        .append_column(
            "n_claims", as_column(np.bincount(basket_idx, minlength=len(baskets)))
        )
        .take(as_column(np.unique(cell_basket_idx[rejected])))
    )
    itemset_outcomes = itemsets.select(["set_id"]).append_column(
        "admitted", as_column(admitted)
    )
    empty_table = pa.Table.from_batches([], OUTCOME_SCHEMA)
    return pa.concat_tables(
        [empty_table, basket_outcomes, itemset_outcomes], promote_options="permissive"
    )


def _match_sets_to_baskets(
    baskets: pa.Table, itemsets: np.ndarray, n_codes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the itemset and basket indices of all matches, sorted by itemset and then basket."""
    match_keys, offset = [], 0
    for block in iter_blocks(baskets.to_batches(), n_codes):
        match_keys += [
            itemset_idx * len(baskets) + offset + basket_idx
            for itemset_idx, basket_idx in block.holdings(itemsets)
        ]
        offset += len(block.baskets)
    return np.divmod(np.sort(np.concatenate(match_keys)), len(baskets))


def _allocate_quota(
    itemset_idx: np.ndarray,
    sizes: np.ndarray,
    cells: np.ndarray,
    quota: np.ndarray,
    n_cells: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of rejected cells and the number of admitted claims per itemset.

    ``itemset_idx`` and ``sizes`` give each claim's itemset and cell count. ``cells`` concatenates
    their cell indices in claim order. A rejected claim withholds its lowest code, which is the
    item shared by the most itemsets.
    """
    rejected = np.zeros(n_cells, bool)
    remaining = quota.copy()
    while len(itemset_idx):
        ends = np.cumsum(sizes)
        starts = ends - sizes
        lowest_code_cells = cells[ends - 1]
        rejected[lowest_code_cells[(sizes == 1) & (remaining[itemset_idx] == 0)]] = True
        eligible = ~np.logical_or.reduceat(rejected[cells], starts)
        claim_counts = np.bincount(itemset_idx[eligible], minlength=len(remaining))
        rank_cutoffs = np.cumsum(claim_counts) - claim_counts + remaining
        deferred = np.zeros(n_cells, bool)
        deferred[
            lowest_code_cells[
                eligible & (np.cumsum(eligible) > rank_cutoffs[itemset_idx])
            ]
        ] = True
        pending = deferred[cells] & np.repeat(eligible, sizes)
        sizes = np.add.reduceat(pending, starts)
        remaining -= np.bincount(
            itemset_idx[eligible & (sizes == 0)], minlength=len(remaining)
        )
        itemset_idx = itemset_idx[sizes > 0]
        sizes = sizes[sizes > 0]
        cells = cells[pending]
    return rejected, quota - remaining
