"""Find similar documents within LSH buckets of any size without materialising all pairs.

Each bucket is split into slices of bounded load, and each task compares a pair of slices (a
*tile*). Tiles are processed in two passes. The first uses only signatures to find members with a
candidate match. The second fetches only those members' texts and compares full shingle sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillstock.llm.batches import map_groups
from tillstock.llm.components import EDGE_SCHEMA
from tillstock.llm.minhash import MinHash
from tillstock.llm.ragged import Ragged, sizes_to_offsets, ranges
from tillstock.llm.text import generate_hash_seeds
from tillstock.operators.joins import aggregate_per_key
from tillstock.operators.partitioning import hash_repartition
from tillstock.schemas import to_ddl

# A member's load is its shingle count plus a fixed overhead that caps a slice at about 500 members.
SLICE_LOAD = 1_000_000
MEMBER_LOAD = 2_000

# A doc_id may have several texts, each of which is a separate member.
MEMBER_KEY = ["doc_id", "row_hash"]

_PAIR_BATCH_SIZE = 1 << 13
_MEMBER_SCHEMA = {
    "tile": "bigint",
    "band": "int",
    "side": "bigint",
    "doc_id": "bigint",
    "row_hash": "bigint",
    "component": "bigint",
    "n_shingles": "bigint",
    "signature": "binary",
}


def load(where: Column) -> Column:
    """Sum the load of the members that match a condition."""
    return F.sum(when(where, col("n_shingles") + MEMBER_LOAD).otherwise(0))


@dataclass(frozen=True)
class Verifier:
    """Verifies candidate pairs within buckets.

    ``signatures`` and ``texts`` cover all bucket members, with one row per ``MEMBER_KEY``.
    """

    signatures: DataFrame
    texts: DataFrame
    minhash: MinHash
    slice_load: int

    def links_within(self, members: DataFrame) -> DataFrame:
        """Return ``EDGE_SCHEMA`` edges between the components of similar members of a bucket.

        ``members`` has ``bucket``, ``band``, the ``MEMBER_KEY`` columns, ``n_shingles``,
        ``component`` and ``is_open``. A pair is compared only if at least one member is open.
        A pair that also shares an earlier band is handled by that band's bucket.
        """
        minhash = self.minhash

        def select_candidates(tile: pa.Table) -> pa.Table:
            return tile.take(np.union1d(*find_candidate_pairs(tile, minhash)))

        def verify_tile(tile: pa.Table) -> dict:
            return _verify_pairs(tile, *find_candidate_pairs(tile, minhash), minhash)

        tiles = hash_repartition(self.tiles(members), "tile")
        candidates = map_groups(
            tiles, "tile", select_candidates, to_ddl(_MEMBER_SCHEMA)
        )
        with_texts = hash_repartition(candidates.join(self.texts, MEMBER_KEY), "tile")
        return map_groups(with_texts, "tile", verify_tile, EDGE_SCHEMA)

    def tiles(self, members: DataFrame) -> DataFrame:
        """Assign members to tiles.

        Open slices are numbered first and pair with every slice; the rest pair only with open ones.
        """
        is_open = col("is_open")
        n_open = col("open_slices")
        n_other = col("other_slices")
        slice_counts = aggregate_per_key(
            members,
            ["bucket"],
            ceil(load(is_open) / self.slice_load).alias("open_slices"),
            ceil(load(~is_open) / self.slice_load).alias("other_slices"),
        )
        row_hash, peer = col("row_hash"), col("met")
        slice_id = when(is_open, pmod(row_hash, n_open)).otherwise(
            n_open + pmod(row_hash, n_other)
        )
        n_peers = when(is_open, n_open + n_other).otherwise(n_open)
        return (
            members.join(slice_counts.where(n_open > 0), "bucket")
            .join(self.signatures, MEMBER_KEY)
            .withColumn("met", explode(sequence(lit(0), n_peers - 1)))
            .withColumn(
                "tile",
                xxhash64("bucket", least(slice_id, peer), greatest(slice_id, peer)),
            )
            .withColumn(
                "side", when(slice_id == peer, col("doc_id")).otherwise(slice_id)
            )
            .select(*_MEMBER_SCHEMA)
        )


def find_candidate_pairs(
    tile: pa.Table, minhash: MinHash
) -> tuple[np.ndarray, np.ndarray]:
    """Return row index pairs that differ in side and component and pass the Bayesian test."""
    side, component, size = (
        tile[name].to_numpy() for name in ("side", "component", "n_shingles")
    )
    is_eligible = (side[:, None] < side) & (component[:, None] != component)
    size_mask = minhash.similar(size[:, None], size)
    left, right = np.nonzero(is_eligible & size_mask & size_mask.T)
    signatures = Ragged.from_binary(tile["signature"], "u4").values.reshape(
        len(tile), -1
    )
    index_batches = _filter_candidate_pairs(
        signatures, left, right, tile["band"][0].as_py(), minhash
    )
    pair_idx = np.concatenate([np.empty(0, np.int64), *index_batches])
    return left[pair_idx], right[pair_idx]


def _filter_candidate_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    band: int,
    minhash: MinHash,
) -> Iterator[np.ndarray]:
    by_band = signatures.reshape(len(signatures), minhash.bands, minhash.band_width)
    earlier_bands = by_band[:, :band] @ generate_hash_seeds(minhash.band_width)
    for start in range(0, len(left), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        already_seen = (earlier_bands[left[batch]] == earlier_bands[right[batch]]).any(
            axis=1
        )
        unseen_idx = start + np.flatnonzero(~already_seen)
        yield unseen_idx[
            minhash.plausible(signatures, left[unseen_idx], right[unseen_idx])
        ]


def _verify_pairs(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, minhash: MinHash
) -> dict:
    """Verify pairs by exact Jaccard similarity, skipping those already in the same component."""
    shingles = minhash.shingles(tile["text"])
    components = tile["component"].to_numpy()
    merged = components.copy()
    rows, counts = np.unique(left, return_counts=True)
    for row, candidates in zip(rows, np.split(right, np.cumsum(counts))):
        candidates = candidates[merged[candidates] != merged[row]]
        sizes = shingles.sizes[candidates]
        query = np.sort(shingles[row])
        targets = shingles.values[ranges(shingles.offsets[candidates], sizes)]
        in_query = (
            np.append(query, query.dtype.type(0))[np.searchsorted(query, targets)]
            == targets
        )
        overlap = Ragged(in_query, sizes_to_offsets(sizes)).sums()
        matches = candidates[
            (overlap > 0) & minhash.similar(overlap, len(query) + sizes - overlap)
        ]
        if len(matches):
            to_merge = merged[[row, *matches]]
            merged[np.isin(merged, to_merge)] = to_merge.min()
    return {"low": merged[merged < components], "high": components[merged < components]}
